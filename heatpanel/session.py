"""Spark session helpers and shared-folder resolution."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[8]", app: str = "heatpanel",
                  shuffle_partitions: int = 8, extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    AQE is on so shuffle partitions coalesce and skewed joins split at run time;
    the session time zone is UTC so timestamps read from Parquet keep their wall
    clock values.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    expose_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs that cut lineage or keep state across runs write below this folder,
    which on a cluster is a distributed file system visible to all executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root and sc.master.startswith("local"):
        # a single-machine session: its local disk is the shared folder
        import tempfile
        root = tempfile.mkdtemp(prefix="heatpanel-checkpoint-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that persist state need a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def expose_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers started from this driver.

    Steps that run Python (``mapInPandas``, ``applyInPandas``) unpickle functions
    defined in this package.  On a cluster the package is installed on the
    executors or shipped with ``--py-files``; for a driver running from a source
    checkout this adds the checkout to the workers' ``PYTHONPATH``.
    """
    import os

    import heatpanel

    root = os.path.dirname(os.path.dirname(os.path.abspath(heatpanel.__file__)))
    env = spark.sparkContext.environment
    parts = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in parts:
        env["PYTHONPATH"] = os.pathsep.join([root, *parts])


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df, name: str):
    """Write ``df`` below the shared checkpoint folder and continue from the files.

    Later steps then read columns of a finished table, so a lost executor costs
    a reread and not the work above it.  Shuffle files behind the table are of no
    further use, so Spark is told to remove them when the write ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df):
    """Write ``df`` to the checkpoint folder and continue from it (cuts the lineage).

    Used for intermediate tables that several later steps read, so their plans
    stay small and a lost executor recomputes from the checkpoint, not from the
    raw feeds.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    # a reliable checkpoint writes the data in a second job; keeping the rows
    # from the first one avoids computing the plan twice
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
