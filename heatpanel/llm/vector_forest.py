"""Near-duplicate vectors by a forest of random-projection trees.

Every tree halves the vectors again and again at the median of a random
projection.  Vectors close to a cut go to both sides, so a close pair seldom
parts, and the trees differ, so a pair parted in one is met in another.  The
vectors of a leaf are compared with each other, and verified links are united.

Vectors so dense that no cut can part them would fill leaves without bound.  They
are set aside first, as balls of half the linking angle: all members of a ball are
linked, which needs no comparison, and only vectors around it are held against them.

No pair is written down.  A leaf counts the links of each of its vectors that no
earlier leaf has seen, and passes on one link per vector that keeps them connected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import read_table, stored

SEED = 7
MARGIN = 1e-9
BLOCK = 2048
COMPARED = "at bigint, n bigint, root bigint"


def unit_rows(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Arrow lists of ``width`` numbers as rows of length one, in double precision."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    rows = rows / np.abs(rows).max(1, initial=0, keepdims=True)  # squares of extreme values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class Tree:
    """One tree.  At level l, ``state[l]`` gives each node's place in ``cuts[l]``, or -1 - its leaf if it ends there.

    The parts of the k-th cut node are the nodes 2k and 2k + 1 of the next level.
    """

    directions: np.ndarray
    overlap: float
    state: list[np.ndarray]
    cuts: list[np.ndarray]

    def halve(self, along: np.ndarray, at: np.ndarray, node: np.ndarray, cut: np.ndarray):
        beyond = along[at] - cut[node]
        low, high = beyond < self.overlap, beyond >= -self.overlap
        return np.r_[at[low], at[high]], np.r_[2 * node[low], 2 * node[high] + 1]

    def leaves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that a row falls into."""
        found, at, node = [], np.arange(len(rows)), np.zeros(len(rows), np.int64)
        for direction, state, cut in zip(self.directions, self.state, self.cuts):
            to = state[node]
            found.append((at[to < 0], -1 - to[to < 0]))
            at, node = self.halve(rows @ direction, at[to >= 0], to[to >= 0], cut)
        return tuple(np.concatenate(x) for x in zip(*found))


def fit_tree(sample: np.ndarray, leaf_rows: float, overlap: float, random: np.random.Generator, levels: int = 40) -> Tree:
    """Cut at the medians of random projections until a leaf holds ``leaf_rows`` of the sample.

    A node also ends as a leaf where more than a quarter of it lies close to the cut.
    """
    directions = random.normal(size=(levels, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    tree = Tree(directions, overlap, [], [])
    at, node, nodes, leaves = np.arange(len(sample)), np.zeros(len(sample), np.int64), 1, 0
    for level in range(levels):
        along = sample @ directions[level]
        order = np.lexsort((along[at], node))
        at, node = at[order], node[order]
        starts = np.searchsorted(node, np.arange(nodes + 1))
        size = np.diff(starts)
        cut = np.r_[along[at], 0][(starts[:-1] + starts[1:]) // 2]
        close = np.bincount(node[np.abs(along[at] - cut[node]) <= overlap], minlength=nodes)
        goes_on = (size > leaf_rows) & (close <= size / 4) & (level < levels - 1)
        state = np.where(goes_on, np.cumsum(goes_on) - 1, -leaves - np.cumsum(~goes_on))
        leaves += int((~goes_on).sum())
        tree.state.append(state)
        tree.cuts.append(cut[goes_on])
        nodes = 2 * int(goes_on.sum())
        if not nodes:
            break
        to = state[node]
        at, node = tree.halve(along, at[to >= 0], to[to >= 0], cut[goes_on])
    return tree


def fit_forest(sample: np.ndarray, n_rows: int, least_cosine: float, trees: int, leaf_rows: int) -> list[Tree]:
    """Trees whose leaves hold about ``leaf_rows`` of all ``n_rows`` rows, and at least eight of the sample.

    Rows go to both sides of a cut if they lie closer to it than half of what a
    pair at ``least_cosine`` differs by along a random direction.
    """
    overlap = 0.5 * np.sqrt((2 - 2 * least_cosine) / sample.shape[1])
    random = np.random.default_rng(SEED)
    return [fit_tree(sample, max(8, leaf_rows * len(sample) / max(1, n_rows)), overlap, random) for _ in range(trees)]


def forest_leaves(forest: list[Tree], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) over all trees, with leaves of different trees numbered apart."""
    found = [(row, leaf * len(forest) + t) for t, tree in enumerate(forest) for row, leaf in [tree.leaves(rows)]]
    return tuple(np.concatenate(x) for x in zip(*found))


def dense_centres(sample: np.ndarray, least_cosine: float, least_members: int = 32) -> np.ndarray:
    """Sampled vectors with ``least_members`` or more of the sample within half the linking angle.

    The fullest ball is taken first, then the fullest of what is left.
    """
    inside = np.vstack([sample[i:i + 1024] @ sample.T >= np.cos(np.arccos(least_cosine) / 2)
                        for i in range(0, len(sample), 1024)]) if len(sample) else np.zeros((0, 0), bool)
    members, centres = inside.sum(1), []
    while len(members) and members.max() >= least_members:
        best = int(members.argmax())
        centres.append(best)
        gone = inside[best].copy()
        members = members - inside[:, gone].sum(1)
        inside[:, gone] = False
    return sample[centres]


def _components(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row of a symmetric link matrix can reach."""
    root = np.arange(len(linked))
    new = linked.any(1)
    for start in np.flatnonzero(new):
        if new[start]:
            ahead = np.array([start])
            new[start] = False
            while len(ahead):
                root[ahead] = start
                ahead = np.flatnonzero(linked[ahead].any(0) & new)
                new[ahead] = False
    return root


def _met_before(leaves: pa.ListArray, leaf: int) -> np.ndarray:
    """Which pairs of rows share a leaf numbered below ``leaf``."""
    values, rows = leaves.flatten().to_numpy(), np.repeat(np.arange(len(leaves)), pa.compute.list_value_length(leaves))
    earlier = values < leaf
    rows, (_, columns) = rows[earlier], np.unique(values[earlier], return_inverse=True)
    met = np.zeros((len(leaves), len(leaves)), bool)
    for low in range(0, columns.max(initial=-1) + 1, BLOCK):
        part = (columns >= low) & (columns < low + BLOCK)
        held = np.zeros((len(leaves), BLOCK), np.float32)
        held[rows[part], columns[part] - low] = 1
        met |= held @ held.T > 0
    return met


def _compare(width: int, least_cosine: float):
    """Links within a cell: its rows of side 0 with all others of side 0, those of side 1 with those of side 2."""

    def compare(key: tuple, cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("at")
        rows, side, at = unit_rows(cell["vector"], width), cell["side"].to_numpy(), cell["at"].to_numpy()
        linked = (rows @ rows.T >= least_cosine) & (side[:, None] + side[None, :] == np.where(side == 0, 0, 3)[:, None])
        np.fill_diagonal(linked, False)
        some = np.flatnonzero(linked.any(1))
        linked, at = linked[np.ix_(some, some)], at[some]
        root = at[_components(linked)]
        n = (linked & ~_met_before(cell["leaves"].combine_chunks().take(pa.array(some)), key[0].as_py())).sum(1)
        return pa.table({"at": at, "n": n, "root": root}, pa.schema([(c, pa.int64()) for c in ("at", "n", "root")]))

    return compare


def _dealt(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rows of each cell in blocks of bounded size, a copy for every block that they are compared with.

    ``rows`` holds (cell, part); part 0 is compared with itself, part 1 with part 2.
    """
    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("at"), F.col(n)).cast("int")

    def others(n: str) -> Column:
        return F.sequence(F.lit(0), F.col(n) - 1)

    own = block("own_blocks")
    both = F.transform(others("own_blocks"), lambda o: F.struct(
        F.least(own, o).alias("i"), F.greatest(own, o).alias("j"),
        F.when(own == o, 0).when(own < o, 1).otherwise(2).alias("side")))
    left = F.transform(others("other_blocks"), lambda o: F.struct(own.alias("i"), o.alias("j"), F.lit(1).alias("side")))
    right = F.transform(others("other_blocks"), lambda o: F.struct(o.alias("i"), own.alias("j"), F.lit(2).alias("side")))
    n = sizes.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    own_n = n.select("cell", "part", F.col("blocks").alias("own_blocks"))
    other_n = n.where("part > 0").select("cell", (3 - F.col("part")).alias("part"), F.col("blocks").alias("other_blocks"))
    placed = rows.join(own_n, ["cell", "part"]).join(other_n, ["cell", "part"], "left").where("part = 0 or other_blocks > 0")
    return placed.withColumn("to", F.explode(F.when(F.col("part") == 0, both).when(F.col("part") == 1, left).otherwise(right))) \
        .select("cell", "to.*", "at", "vector", "leaves")


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.95, trees: int = 8, leaf_rows: int = 256,
                           sample_rows: int = 1 << 16, dense_sample_rows: int = 1 << 13) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Rows are linked if a leaf or ball brings them together and their cosine is
    ``least_cosine`` or more.  n_links counts a row's links, component_id is the
    smallest vec_id that links can reach, and kept marks the row that bears it.
    Vectors that are null, zero or hold a null or non-finite component link with
    nothing; shorter ones count as padded with zeros.  Rows that share an id stay
    apart, and rows without one are linked but never name a group.

    Trees and balls are fitted on at most about ``sample_rows`` and
    ``dense_sample_rows`` rows, picked by hash; every row is indexed.
    """
    component = F.col("embedding")
    usable = (component.isNotNull() & F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(component, lambda x: x != 0))
    rows = stored(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.when(usable, component).alias("vector"))
                  .withColumn("at", F.monotonically_increasing_id()), "vectors")
    n_rows, width = rows.where("vector is not null").agg(F.count("*"), F.max(F.size("vector"))).first()
    none = rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                       F.col("vec_id").isNotNull().alias("kept"))
    if not n_rows:
        return none
    zeros = F.array_repeat(F.lit(0).cast(rows.schema["vector"].dataType.elementType), F.lit(width) - F.size("vector"))
    padded = rows.where("vector is not null").select("at", F.concat("vector", zeros).alias("vector"))

    share = F.pmod(F.xxhash64("at", F.lit(SEED)), F.lit(1 << 30)) / (1 << 30)
    sample = unit_rows(padded.where(share < sample_rows / n_rows).select("vector").toArrow()["vector"], width)
    centres = dense_centres(sample[:dense_sample_rows], least_cosine)
    half = np.arccos(least_cosine) / 2
    in_ball, near_ball = np.cos(half) + MARGIN, np.cos(min(3 * half, np.pi)) - MARGIN
    loose = sample[(sample @ centres.T < in_ball).all(1)]
    forest = fit_forest(loose, round(n_rows * len(loose) / max(1, len(sample))), least_cosine, trees, leaf_rows)

    def place(batches):
        """Ball, balls around and leaves of every row; rows of a ball are in no leaf."""
        for b in batches:
            if not b.num_rows:
                continue
            unit = unit_rows(b["vector"], width)
            cosine = unit @ centres.T
            ball = np.where((cosine >= in_ball).any(1), (cosine >= in_ball).argmax(1), -1) if len(centres) else np.full(len(unit), -1)
            # two balls are compared once, as the later around the earlier
            around = (cosine >= near_ball) & ((ball < 0)[:, None] | (np.arange(len(centres)) < ball[:, None]))
            free = np.flatnonzero(ball < 0)
            row, leaf = forest_leaves(forest, unit[free])
            order = np.lexsort((leaf, row))

            def lists(row, value):
                return pa.ListArray.from_arrays(np.r_[0, np.cumsum(np.bincount(row, minlength=len(unit)))].astype(np.int32),
                                                pa.array(value, pa.int64()))

            yield pa.RecordBatch.from_arrays([b["at"], b["vector"], pa.array(ball, pa.int64()), lists(*np.nonzero(around)),
                                              lists(free[row[order]], leaf[order])],
                                             ["at", "vector", "ball", "around", "leaves"])

    kind = padded.schema["vector"].dataType.simpleString()
    placed = stored(padded.mapInArrow(place, f"at bigint, vector {kind}, ball bigint, around array<bigint>, leaves array<bigint>"),
                    "placed-vectors")
    # cells: leaves by number, balls below zero
    cells = F.concat(F.transform("leaves", lambda x: F.struct(x.alias("cell"), F.lit(0).alias("part"))),
                     F.transform("around", lambda x: F.struct((-1 - x).alias("cell"), F.lit(2).alias("part"))),
                     F.when(F.col("ball") >= 0, F.array(F.struct((-1 - F.col("ball")).alias("cell"), F.lit(1).alias("part"))))
                     .otherwise(F.array()))
    in_cells = placed.select("at", "vector", "leaves", F.explode(cells).alias("c")).select("at", "vector", "leaves", "c.*")
    sizes = stored(in_cells.groupBy("cell", "part").agg(F.count("*").alias("n")), "cell-sizes")
    compared = stored(_dealt(in_cells, sizes.where("part > 0 or n > 1")).groupBy("cell", "i", "j")
                      .applyInArrow(_compare(width, least_cosine), COMPARED), "compared-vectors")

    balls = placed.where("ball >= 0").groupBy("ball").agg(F.min("at").alias("root"), (F.count("*") - 1).alias("n"))
    members = placed.where("ball >= 0").select("at", "ball").join(F.broadcast(balls), "ball").select("at", "n", "root")
    links = compared.union(members)
    roots = connected_components(links.select(F.col("at").alias("a"), F.col("root").alias("b")))
    named = (rows.join(links.groupBy("at").agg(F.sum("n").alias("n_links")), "at", "left")
             .join(roots.withColumnRenamed("node", "at"), "at", "left").withColumn("root", F.coalesce("root", "at")))
    names = named.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return named.join(names, "root").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all stored embeddings."""
    return near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))
