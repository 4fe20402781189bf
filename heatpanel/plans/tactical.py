"""Tactical model: daily features, forward-move labels, walk-forward AUC and the report.

Per market, the daily panel is forward-filled and rows without a price are
dropped; all offsets count these rows.  Feature, label and fold windows share
one partitioning by market.  Each market's daily history is bounded by the
calendar (about 9,000 rows since 1990), so per-market windows and per-market
model fits stay bounded however many markets there are.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatpanel.functions.scalars import asymmetry_band, round_half_even, years_between
from heatpanel.operators import model as M
from heatpanel.operators import windows as W
from heatpanel.operators.align import forward_fill
from heatpanel.session import materialize
from heatpanel.spec import ALL_FEATURES, CORE_FEATURES, CREDIT_CANDIDATES, PANEL_COLUMNS, TARGETS, TacticalSpec

KEYS = ["market"]


def filled_daily(daily: DataFrame) -> DataFrame:
    """Daily panel forward-filled per market, rows without a price dropped."""
    return forward_fill(daily, list(PANEL_COLUMNS), keys=KEYS).filter(F.col("sp500").isNotNull())


def _span_years(c: str) -> F.Column:
    whole = Window.partitionBy(*KEYS)
    d = F.when(F.col(c).isNotNull(), F.col("date"))
    return years_between(F.min(d).over(whole), F.max(d).over(whole))


def with_credit_choice(filled: DataFrame, spec: TacticalSpec = TacticalSpec()) -> DataFrame:
    """Add ``baa_years``, ``hy_years`` and ``credit_series`` (first candidate with enough history)."""
    years = {"baa_spread": "baa_years", "hy_oas": "hy_years"}
    out = filled
    for c in CREDIT_CANDIDATES:
        out = out.withColumn(years[c], _span_years(c))
    choice = F.lit(None).cast("string")
    for c in reversed(CREDIT_CANDIDATES):
        choice = F.when(F.col(years[c]) >= F.lit(spec.min_years), F.lit(c)).otherwise(choice)
    return out.withColumn("credit_series", choice)


def credit_series_selection(filled: DataFrame, spec: TacticalSpec = TacticalSpec()) -> DataFrame:
    chosen = with_credit_choice(filled, spec)
    return (chosen.groupBy("market")
            .agg(F.first("credit_series").alias("credit_series"), F.first("baa_years").alias("baa_years"),
                 F.first("hy_years").alias("hy_years")))


def label_columns(price: F.Column, spec: TacticalSpec) -> dict:
    hi, lo = W.forward_extrema(price, spec.horizon, KEYS)
    return {"fwd_high": hi, "fwd_low": lo}


def forward_move_labels(filled: DataFrame, spec: TacticalSpec = TacticalSpec()) -> DataFrame:
    """Rally / decline labels: a +/-threshold move of the price within the next ``horizon`` rows."""
    ext = label_columns(F.col("sp500"), spec)
    out = filled.select("market", "date", "sp500", ext["fwd_high"].alias("fwd_high"), ext["fwd_low"].alias("fwd_low"))
    return out.select("market", "date", "sp500", "fwd_high", "fwd_low", *_labels(spec))


def _labels(spec: TacticalSpec):
    up = F.try_divide(F.col("fwd_high"), F.col("sp500")) - F.lit(1) >= F.lit(spec.threshold)
    down = F.try_divide(F.col("fwd_low"), F.col("sp500")) - F.lit(1) <= F.lit(-spec.threshold)
    full = F.col("fwd_high").isNotNull()
    return [F.when(full, F.coalesce(up, F.lit(False)).cast("double")).alias("rally"),
            F.when(full, F.coalesce(down, F.lit(False)).cast("double")).alias("decline")]


def tactical_features(filled: DataFrame, spec: TacticalSpec = TacticalSpec(), keep_choice: bool = False) -> DataFrame:
    """Daily feature matrix and both labels per market.

    The credit features use the market's chosen series and are NULL on every
    row when none qualifies.
    """
    h = spec.horizon
    f = with_credit_choice(filled, spec)
    credit = (F.when(F.col("credit_series") == "baa_spread", F.col("baa_spread"))
              .when(F.col("credit_series") == "hy_oas", F.col("hy_oas")))
    f = f.withColumn("_credit", credit)
    ext = label_columns(F.col("sp500"), spec)
    feats = {
        "vix": F.col("vix"),
        "sp_3m_mom": W.pct_change(F.col("sp500"), h, KEYS),
        "dgs2_3m_chg": W.lag_diff(F.col("us_2y_yield"), h, KEYS),
        "breakeven": F.col("us_10y_breakeven"),
        "nfci": F.col("nfci"),
        "curve_10y2y": F.col("us_10y_yield") - F.col("us_2y_yield"),
        "credit": F.col("_credit"),
        "credit_3m_chg": W.lag_diff(F.col("_credit"), h, KEYS),
    }
    out = f.select("market", "date", "sp500", "credit_series", *[v.alias(k) for k, v in feats.items()],
                   ext["fwd_high"].alias("fwd_high"), ext["fwd_low"].alias("fwd_low"))
    out = out.select("market", "date", "credit_series", *ALL_FEATURES, *_labels(spec))
    return out if keep_choice else out.drop("credit_series")


def _all_used_present() -> F.Column:
    core = F.lit(True)
    for c in CORE_FEATURES:
        core = core & F.col(c).isNotNull()
    cred = F.lit(True)
    for c in ("credit", "credit_3m_chg"):
        cred = cred & F.col(c).isNotNull()
    return core & (F.col("credit_series").isNull() | cred)


def _trainable() -> F.Column:
    return _all_used_present() & F.col("rally").isNotNull() & F.col("decline").isNotNull()


def training_rows(features: DataFrame) -> DataFrame:
    """Rows with every used feature and both labels present (features kept with credit_series)."""
    return features.filter(_trainable())


def _for_plain_features(fits: DataFrame) -> DataFrame:
    """Coefficients that score features without standardising them first."""
    return fits.drop("coef").withColumnRenamed("raw_coef", "coef")


class TacticalModel:
    """The tactical model of every market, from the filled daily panel."""

    def __init__(self, filled: DataFrame, spec: TacticalSpec = TacticalSpec(), checkpoints: bool = True):
        self.spec = spec
        self._keep = materialize if checkpoints else (lambda df: df)
        features = tactical_features(filled, spec, keep_choice=True)
        self.features = self._keep(M.with_folds(features, KEYS, n_splits=spec.n_splits, gap=spec.gap, used=_trainable()))
        self.train = training_rows(self.features)
        self.folds = M.fold_members(self.train)

    @cached_property
    def scalers(self) -> DataFrame:
        return self._keep(M.scalers(self.folds, KEYS, ALL_FEATURES))

    @cached_property
    def fits(self) -> DataFrame:
        """Coefficients of every usable fold and of fold -1, for standardised and for plain features."""
        fits = M.fit_folds(self.train, KEYS, ALL_FEATURES, TARGETS, self.spec.C)
        usable = self.fold_class_check().select("market", "target", "fold", "usable")
        return self._keep(fits.join(usable, ["market", "target", "fold"], "left").filter("fold = -1 or usable").drop("usable"))

    def walk_forward_folds(self) -> DataFrame:
        return self.folds.filter(F.col("fold") >= 0).select("market", "fold", "date", "role")

    def fold_class_check(self) -> DataFrame:
        f = self.folds.filter(F.col("fold") >= 0)
        aggs = [F.sum((F.col("role") == "train").cast("long")).alias("n_train"),
                F.sum((F.col("role") == "test").cast("long")).alias("n_test")]
        for t in TARGETS:
            for role in ("train", "test"):
                r = F.when(F.col("role") == role, F.col(t))
                aggs.append((F.min(r) < F.max(r)).alias(f"{t}__{role}"))
        g = f.groupBy("market", "fold").agg(*aggs)
        stack = "stack(2, 'rally', rally__train and rally__test, 'decline', decline__train and decline__test) as (target, usable)"
        return g.select("market", "fold", "n_train", "n_test", F.expr(stack)).select(
            "market", "target", "fold", "n_train", "n_test", F.coalesce(F.col("usable"), F.lit(False)).alias("usable"))

    def fold_standardization(self) -> DataFrame:
        pairs = ", ".join(f"'{f}', `{f}__mean`, `{f}__scale`" for f in ALL_FEATURES)
        long = self.scalers.select("market", "fold", F.expr(f"stack({len(ALL_FEATURES)}, {pairs}) as (feature, mean, scale)"))
        return long.filter(F.col("mean").isNotNull())

    def fold_logistic_fits(self) -> DataFrame:
        """Coefficients for every usable fold and for fold -1 (all training rows, both classes)."""
        return self.fits.drop("raw_coef")

    def _test_scores(self) -> DataFrame:
        """Every tested row once per target, with its label as ``y`` and its fold's probability."""
        tested = self.train.filter(F.col("test_fold").isNotNull()).select(
            "market", "date", F.col("test_fold").alias("fold"), *ALL_FEATURES,
            F.inline(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("y")) for t in TARGETS])))
        return M.linear_score(_for_plain_features(self.fits), tested, KEYS, ALL_FEATURES)

    def walk_forward_auc(self, sketched: bool = False) -> DataFrame:
        """Mean ROC AUC over usable folds per market and target; NULL with no usable fold."""
        auc = M.sketched_roc_auc if sketched else M.roc_auc
        per_fold = auc(self._test_scores(), ["market", "target", "fold"])
        means = per_fold.groupBy("market", "target").agg(F.avg("auc").alias("auc"),
                                                          F.count(F.lit(1)).cast("int").alias("n_folds"))
        grid = self.train.select("market").distinct().select(
            "market", F.explode(F.array(*[F.lit(t) for t in TARGETS])).alias("target"))
        return (grid.join(means, ["market", "target"], "left")
                .select("market", "target", "auc", F.coalesce(F.col("n_folds"), F.lit(0)).alias("n_folds")))

    def auc_confidence_bands(self, draws: int = 4000) -> DataFrame:
        """How far each walk-forward AUC could be luck: its 5 % and 95 % points over random draws of whole blocks.

        Labels look ``horizon`` rows ahead, so rows of a fold are drawn in blocks of
        that length.  With ``draws`` draws the points are off by about a third of a
        percent of the distribution.  A market's test rows are bounded by the calendar.
        """
        scored, block = self._test_scores().select("market", "target", "fold", "date", "p", "y"), self.spec.horizon
        return scored.groupBy("market", "target").applyInPandas(
            lambda rows: M.block_bootstrap_auc(rows, block, draws),
            "market string, target string, auc double, low double, high double, n_blocks bigint")

    def status(self) -> DataFrame:
        """Per market: 'ok', or why it gets no probabilities ('no_training_rows', 'single_class')."""
        label = {t: F.when(_trainable(), F.col(t)) for t in TARGETS}
        both = [F.min(c) < F.max(c) for c in label.values()]
        return self.features.groupBy("market").agg(
            F.when(F.count(label["rally"]) == 0, "no_training_rows").when(both[0] & both[1], "ok")
            .otherwise("single_class").alias("status"))

    def latest_row(self) -> DataFrame:
        """Per market, the latest row whose used features are all present (labels not needed)."""
        ok = self.features.filter(_all_used_present())
        return (ok.groupBy("market").agg(F.max_by(F.struct(*ALL_FEATURES, "credit_series"), F.col("date")).alias("_r"),
                                          F.max("date").alias("as_of"))
                .select("market", "as_of", *[F.col(f"_r.{f}").alias(f) for f in ALL_FEATURES + ("credit_series",)]))

    def latest_z(self) -> DataFrame:
        full = self.scalers.filter(F.col("fold") == -1).drop("fold")
        j = self.latest_row().join(full, "market")
        return j.select("market", "as_of", "credit_series", *[((F.col(f) - F.col(f"{f}__mean")) / F.col(f"{f}__scale")).alias(f)
                                                              for f in ALL_FEATURES])

    def net_probability(self) -> DataFrame:
        full = _for_plain_features(self.fits.filter(F.col("fold") == -1).drop("fold"))
        out = latest = self.latest_row().join(self.train.select("market").distinct(), "market", "left_semi")
        for t in TARGETS:
            scored = M.linear_score(full.filter(F.col("target") == t).drop("target"), latest, KEYS, ALL_FEATURES, group=[])
            out = out.join(scored.select("market", F.col("p").alias(f"p_{t}")), "market", "left")
        return out.withColumn("net", F.col("p_rally") - F.col("p_decline")).select(
            "market", "as_of", "p_rally", "p_decline", "net")

    def feature_contributions(self) -> DataFrame:
        """(coef_rally - coef_decline) * z_latest per used feature, in log-odds, ranked."""
        full = self.fits.filter((F.col("fold") == -1) & (F.col("term") != "intercept"))
        coef = full.groupBy("market", F.col("term").alias("feature")).agg(
            *[F.max(F.when(F.col("target") == t, F.col("coef"))).alias(f"c_{t}") for t in TARGETS])
        z = self.latest_z()
        zl = z.select("market", "credit_series", F.explode(F.array(*[
            F.struct(F.lit(i).alias("pos"), F.lit(f).alias("feature"), F.col(f).alias("z"))
            for i, f in enumerate(ALL_FEATURES)])).alias("_f"))
        zl = zl.select("market", "credit_series", "_f.pos", "_f.feature", "_f.z").filter(
            (F.col("pos") < len(CORE_FEATURES)) | F.col("credit_series").isNotNull())
        j = zl.join(coef, ["market", "feature"], "left")
        contrib = (F.col("c_rally") - F.col("c_decline")) * F.col("z")
        j = j.withColumn("contribution", contrib)
        w = Window.partitionBy("market").orderBy(F.col("contribution").desc_nulls_last(), F.col("pos"))
        return j.select("market", "feature", "contribution", F.row_number().over(w).cast("int").alias("rank"),
                        F.when(F.col("contribution") >= 0, "toward rally")
                        .when(F.col("contribution") < 0, "toward decline").alias("direction"), "pos")

    def report(self) -> DataFrame:
        """One tactical report per market with training rows, rounded half to even."""
        net = self.net_probability()
        auc = self.walk_forward_auc().groupBy("market").agg(
            *[F.max(F.when(F.col("target") == t, F.col("auc"))).alias(f"auc_{t}") for t in TARGETS])
        contrib = self.feature_contributions()
        cmap = contrib.groupBy("market").agg(F.sort_array(F.collect_list(F.struct(
            "pos", "feature", round_half_even(F.col("contribution"), 4).alias("v")))).alias("_c"))
        cmap = cmap.select("market", F.map_from_arrays(F.col("_c.feature"), F.col("_c.v")).alias("contributions"))
        base = self.train.groupBy("market").agg(F.count(F.lit(1)).alias("n_samples"), F.min("date").alias("history_start"),
                                                F.first("credit_series").alias("credit_series"))
        out = (base.join(net, "market", "left").join(auc, "market", "left").join(cmap, "market", "left"))
        net_r = round_half_even(F.col("net"), 4)
        return out.select("market", "as_of", round_half_even(F.col("p_rally"), 4).alias("p_rally"),
                          round_half_even(F.col("p_decline"), 4).alias("p_decline"), net_r.alias("net"),
                          round_half_even(F.col("auc_rally"), 3).alias("auc_rally"),
                          round_half_even(F.col("auc_decline"), 3).alias("auc_decline"),
                          "contributions", F.col("n_samples").cast("long").alias("n_samples"), "history_start",
                          "credit_series", asymmetry_band(net_r).alias("asymmetry"))


def backtest(filled: DataFrame, spec: TacticalSpec = TacticalSpec()) -> DataFrame:
    """What prices did after each tactical label, over the walk-forward test rows of all markets.

    A training row whose label looks ``horizon`` rows ahead into the test block
    is left out, because its outcome was not known when the block began.  Folds
    whose remaining rows lack a class of either target are skipped.
    """
    order = Window.partitionBy("market").orderBy("date")
    features = tactical_features(filled, spec, keep_choice=True).withColumn("known_on", F.lead("date", spec.horizon).over(order))
    rows = M.with_folds(training_rows(features), KEYS, n_splits=spec.n_splits, gap=spec.gap)
    starts = F.array(*[F.min(F.when(F.col("test_fold") == j, F.col("date"))).over(Window.partitionBy("market"))
                       for j in range(spec.n_splits)])
    known = F.filter("train_folds", lambda j: (j >= 0) & (F.col("known_on") < F.get("_starts", j)))
    rows = materialize(rows.withColumn("_starts", starts).select(
        "market", *ALL_FEATURES, *TARGETS, known.alias("train_folds"), F.col("test_fold").alias("fold")))
    fits = materialize(_for_plain_features(M.fit_folds(rows, KEYS, ALL_FEATURES, TARGETS, spec.C)))
    rows = rows.drop("train_folds").filter(F.col("fold").isNotNull())
    for t in TARGETS:
        own = fits.filter(F.col("target") == t).drop("target")
        rows = M.linear_score(own, rows, KEYS, ALL_FEATURES, group=["fold"]).withColumnRenamed("p", f"p_{t}")
    net = F.col("p_rally") - F.col("p_decline")
    return (rows.select("market", *TARGETS, net.alias("net"), asymmetry_band(round_half_even(net, 4)).alias("asymmetry"))
            .groupBy("asymmetry").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("market").alias("n_markets"),
                                      F.avg("net").alias("mean_net"), *[F.avg(t).alias(f"share_{t}") for t in TARGETS]))


REPORT_FIELDS = ("as_of", "p_rally", "p_decline", "net", "auc_rally", "auc_decline", "contributions", "n_samples",
                 "history_start", "credit_series")


def report_json(report: DataFrame) -> DataFrame:
    """Each report as one JSON object, dates ISO, NULL fields written as null."""
    from heatpanel.functions.scalars import iso_date
    body = F.struct(*[(iso_date(c) if c in ("as_of", "history_start") else F.col(c)).alias(c) for c in REPORT_FIELDS])
    return report.select("market", F.to_json(body, {"ignoreNullFields": "false"}).alias("report"))


def pooled_model(filled: DataFrame, spec: TacticalSpec = TacticalSpec(), n_blocks: int = 6) -> DataFrame:
    """One logistic model per target over all markets' rows (six core features, z-scored per market).

    Folds cut the sorted distinct dates into ``n_blocks`` equal blocks, of which the
    first takes the remainder; fold j tests block j + 1 and trains on those before it.  The fits use the
    distributed Newton iteration, so no group is ever gathered into one task.
    Output: (target, term, coef) of the all-rows fit, with the mean AUC of the
    usable folds repeated on each row.
    """
    feats = list(CORE_FEATURES)
    f = tactical_features(filled, spec)
    ok = F.col("rally").isNotNull() & F.col("decline").isNotNull()
    for c in feats:
        ok = ok & F.col(c).isNotNull()
    rows = f.filter(ok)
    whole = Window.partitionBy("market")
    z = rows.select("market", "date", "rally", "decline", *[
        ((F.col(c) - F.avg(c).over(whole))
         / F.when(F.stddev_pop(c).over(whole) == 0, F.lit(1.0)).otherwise(F.stddev_pop(c).over(whole))).alias(c)
        for c in feats])
    # blocks of the distinct dates: one row per date, bounded by the calendar
    dates = z.select("date").distinct()
    pos = F.row_number().over(Window.orderBy("date")) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    size = F.floor(n / n_blocks)
    from_end = F.when(size > 0, F.floor((n - 1 - pos) / size))
    blocks = dates.select("date", F.greatest(n_blocks - 1 - F.coalesce(from_end, F.lit(n_blocks)), F.lit(0)).cast("int").alias("block"))
    zb = z.join(F.broadcast(blocks), "date")
    member = F.explode(F.array(*[F.struct(F.lit(j).alias("fold"),
                                          F.when(F.lit(j) == -1, F.lit("train"))
                                          .when(F.col("block") <= F.lit(j), F.lit("train"))
                                          .when(F.col("block") == F.lit(j + 1), F.lit("test")).alias("role"))
                                 for j in range(-1, n_blocks - 1)]))
    ex = zb.select("*", member.alias("_m")).select("*", "_m.fold", "_m.role").drop("_m").filter(F.col("role").isNotNull())
    by_target = ex.select("*", F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("y"))
                                                    for t in TARGETS])).alias("_t")) \
        .select("fold", "role", *feats, F.col("_t.target").alias("target"), F.col("_t.y").alias("y"))
    by_target = materialize(by_target)
    classes = (by_target.groupBy("target", "fold", "role").agg((F.min("y") < F.max("y")).alias("both")))
    usable = (classes.groupBy("target", "fold").agg(F.min(F.col("both").cast("int")).alias("ok"),
                                                     F.count(F.lit(1)).alias("parts")))
    usable_keys = {(r["target"], r["fold"]) for r in usable.collect()
                   if r["ok"] == 1 and (r["fold"] == -1 or r["parts"] == 2)}
    train = by_target.filter(F.col("role") == "train")
    train = train.join(F.broadcast(train.sparkSession.createDataFrame(sorted(usable_keys), "target string, fold int")),
                       ["target", "fold"], "left_semi")
    betas = M.fit_logistic_distributed(train.select("target", "fold", *feats, "y"), feats, ["target", "fold"], spec.C)
    coef_rows = [(t, fo, term, float(b)) for (t, fo), vec in betas.items()
                 for term, b in zip(["intercept", *feats], vec)]
    coefs = train.sparkSession.createDataFrame(coef_rows, "target string, fold int, term string, coef double")
    test = by_target.filter((F.col("role") == "test") & (F.col("fold") >= 0))
    scored = M.linear_score(coefs.filter(F.col("fold") >= 0), test, [], feats, group=["target", "fold"])
    auc = (M.roc_auc(scored, ["target", "fold"], ranges=1000).groupBy("target").agg(F.avg("auc").alias("auc")))
    full = coefs.filter(F.col("fold") == -1).drop("fold")
    return full.join(F.broadcast(auc), "target", "left").select("target", "term", "coef", "auc")
