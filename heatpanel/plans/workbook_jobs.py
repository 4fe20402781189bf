"""Survey and margin workbooks to monthly side series, with per-feed status.

Pipeline per feed: choose the latest file per market by name rules, decode its
cells, find the header row, pick the date and value columns, parse the rows
below the header and reduce them to months.  Every step is keyed by
(market, feed), so a broken file only marks its own market.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatpanel.functions.scalars import keyword_match, parse_decimal, parse_iso_date
from heatpanel.operators import align
from heatpanel.sources import workbooks as wb


@dataclass(frozen=True)
class FeedRule:
    """How one workbook feed is found and read."""
    feed: str
    name_word: str               # lower-cased file name must contain this
    extensions: tuple            # accepted endings of the relative path
    name_exclude: str | None     # case-sensitive word the relative path must not contain
    header_rows: int             # header search depth per sheet
    header_words: tuple          # groups: the row needs a cell matching each group
    roles: dict                  # role -> (include words, exclude words)
    header_required: bool        # False: fall back to sheet 0, row 0
    strip_commas: bool


# The three feeds and their header / column words.
SENTIMENT = FeedRule(
    feed="sentiment", name_word="aaii", extensions=(".xlsx", ".xls"), name_exclude=None, header_rows=20,
    header_words=(("bullish",), ("bearish",)),
    roles={"bullish": (("bullish",), ("average", "avg", "mov", "spread", "dev", "8-week", "8 week")),
           "bearish": (("bearish",), ("average", "avg", "mov", "spread", "dev", "8-week", "8 week"))},
    header_required=True, strip_commas=False)
EXPOSURE = FeedRule(
    feed="exposure", name_word="naaim", extensions=(".xlsx",), name_exclude=None, header_rows=15,
    header_words=(("date",), ("exposure", "mean", "average", "number")),
    roles={"value": (("exposure", "mean", "average", "number"),
                     ("bear", "bull", "quart", "median", "most", "s&p", "sp500", "date"))},
    header_required=False, strip_commas=False)
MARGIN = FeedRule(
    feed="margin", name_word="margin", extensions=(".xlsx",), name_exclude="margin_debt", header_rows=15,
    header_words=(("debit",),),
    roles={"value": (("debit",), ())},
    header_required=True, strip_commas=True)

FEEDS = (SENTIMENT, EXPOSURE, MARGIN)

# Date cells: date-styled numbers arrive as ISO text from the decoder; text
# dates are M/D/YYYY or ISO.
SHEET_DATE_FORMAT = "M/d/yyyy"


def _split_path(files: DataFrame) -> DataFrame:
    rest = F.regexp_extract(F.col("path"), r"^landing/([^/]+)/(.*)$", 2)
    market = F.regexp_extract(F.col("path"), r"^landing/([^/]+)/(.*)$", 1)
    return files.select("path", "modified_at", F.when(market != "", market).alias("market"),
                        F.when(market != "", rest).alias("rel"))


def _candidate(rule: FeedRule) -> Column:
    rel = F.col("rel")
    ext = F.lit(False)
    for e in rule.extensions:
        ext = ext | rel.endswith(e)
    ok = ext & F.lower(rel).contains(rule.name_word)
    if rule.name_exclude:
        ok = ok & ~rel.contains(rule.name_exclude)
    return ok


def candidate_files(files: DataFrame, rules=FEEDS) -> DataFrame:
    """(market, feed, rel, path, modified_at) of every file whose name fits a feed."""
    paths = _split_path(files).filter(F.col("market").isNotNull())
    parts = []
    for r in rules:
        parts.append(paths.filter(_candidate(r)).withColumn("feed", F.lit(r.feed)))
    cand = parts[0]
    for p in parts[1:]:
        cand = cand.unionByName(p)
    return cand


def latest_file_per_feed(files: DataFrame, rules=FEEDS) -> DataFrame:
    """Per market and feed with a candidate: the greatest relative path (binary order) and the count."""
    return (candidate_files(files, rules).groupBy("market", "feed")
            .agg(F.max(F.struct(F.col("rel").cast("binary"), F.col("path"))).alias("_w"),
                 F.count(F.lit(1)).alias("n_candidates"))
            .select("market", "feed", F.col("_w.path").alias("path"), "n_candidates"))


def _header_match(rule: FeedRule) -> Column:
    cond = F.lit(True)
    for group in rule.header_words:
        cond = cond & F.bool_or(keyword_match(F.col("text"), group))
    return cond


def detect_headers(cells: DataFrame, chosen: DataFrame, rules=FEEDS) -> DataFrame:
    """Header (sheet_idx, header_row, found) per chosen (market, feed).

    Rows are tested within the first ``header_rows`` rows of every sheet; the
    first matching sheet, then row, wins.  A feed whose header is optional falls
    back to sheet 0, row 0.
    """
    found = None
    for r in rules:
        rows = (cells.filter((F.col("feed") == r.feed) & (F.col("row_idx") < r.header_rows))
                .groupBy("market", "feed", "sheet_idx", "row_idx").agg(_header_match(r).alias("hit"))
                .filter("hit"))
        found = rows if found is None else found.unionByName(rows)
    first = (found.groupBy("market", "feed")
             .agg(F.min(F.struct("sheet_idx", "row_idx")).alias("_h")))
    optional = F.lit(False)
    for r in rules:
        if not r.header_required:
            optional = optional | (F.col("feed") == r.feed)
    out = chosen.select("market", "feed", "path").join(first, ["market", "feed"], "left")
    hit = F.col("_h").isNotNull()
    return out.select(
        "market", "feed", "path",
        F.when(hit, F.col("_h.sheet_idx")).when(optional, F.lit(0)).cast("int").alias("sheet_idx"),
        F.when(hit, F.col("_h.row_idx")).when(optional, F.lit(0)).cast("int").alias("header_row"),
        hit.alias("found"))


def pick_columns(cells: DataFrame, headers: DataFrame, rules=FEEDS) -> DataFrame:
    """Per (market, feed, role): the leftmost header cell matching the role's words.

    Role ``date`` is column 0.  Returns col_idx and header_text, NULL when no
    header cell qualifies.
    """
    head = (cells.join(headers.filter(F.col("sheet_idx").isNotNull())
                       .select("market", "feed", "sheet_idx", F.col("header_row").alias("row_idx")),
                       ["market", "feed", "sheet_idx", "row_idx"], "inner"))
    aggs = [F.min(F.when(F.col("col_idx") == 0, F.struct("col_idx", "text"))).alias("date")]
    role_names = []
    for r in rules:
        for role, (inc, exc) in r.roles.items():
            name = f"{r.feed}__{role}"
            role_names.append((r.feed, role, name))
            aggs.append(F.min(F.when((F.col("feed") == r.feed) & keyword_match(F.col("text"), inc, exc),
                                     F.struct("col_idx", "text"))).alias(name))
    wide = headers.select("market", "feed", F.col("sheet_idx").isNotNull().alias("_located")).join(
        head.groupBy("market", "feed").agg(*aggs), ["market", "feed"], "left")
    pieces = [wide.select("market", "feed", F.lit("date").alias("role"), F.col("date").alias("_p"), "_located")]
    for feed, role, name in role_names:
        pieces.append(wide.filter(F.col("feed") == feed)
                      .select("market", "feed", F.lit(role).alias("role"), F.col(name).alias("_p"), "_located"))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    # the date is column 0 of any located header
    col_idx = F.when(F.col("role") == "date", F.when(F.col("_located"), F.lit(0))).otherwise(F.col("_p.col_idx"))
    return out.select("market", "feed", "role", col_idx.cast("int").alias("col_idx"),
                      F.col("_p.text").alias("header_text"))


def sheet_date(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.try_to_date(c, SHEET_DATE_FORMAT), parse_iso_date(c))


def data_rows(cells: DataFrame, headers: DataFrame, columns: DataFrame, rule: FeedRule) -> DataFrame:
    """Rows below the header of the chosen sheet, one column per role, parsed.

    Cells are tagged with the role of their column by a join with the picked
    columns, then folded back into rows with one conditional aggregate.
    """
    cols = columns.filter((F.col("feed") == rule.feed) & F.col("col_idx").isNotNull())
    body = (cells.filter(F.col("feed") == rule.feed)
            .join(headers.filter(F.col("feed") == rule.feed).select("market", "sheet_idx", "header_row"),
                  ["market", "sheet_idx"])
            .filter(F.col("row_idx") > F.col("header_row"))
            .join(cols.select("market", "col_idx", "role"), ["market", "col_idx"]))
    roles = ["date", *rule.roles]
    wide = (body.groupBy("market", "row_idx")
            .agg(*[F.max(F.when(F.col("role") == r, F.col("text"))).alias(r) for r in roles]))
    out = wide.select("market", "row_idx", sheet_date("date").alias("date"),
                      *[parse_decimal(F.col(r), strip_commas=rule.strip_commas).alias(r) for r in rule.roles])
    return out


def _usable_markets(columns: DataFrame, rule: FeedRule) -> DataFrame:
    """Markets whose value columns were all found (the feed job reads only these)."""
    need = list(rule.roles)
    return (columns.filter((F.col("feed") == rule.feed) & F.col("role").isin(need))
            .groupBy("market").agg(F.min(F.col("col_idx").isNotNull()).alias("ok"))
            .filter("ok").select("market"))


class WorkbookFeeds:
    """Shared intermediate tables of the three workbook feeds for one manifest.

    ``chosen`` (market, feed, path) says which file to read for whom; by default
    it is the latest file per market and feed.
    """

    def __init__(self, files: DataFrame, rules=FEEDS, keep=None, chosen: DataFrame | None = None):
        keep = keep or (lambda df: df)
        self.files = files
        self.rules = rules
        self.chosen = keep(latest_file_per_feed(files, rules) if chosen is None else chosen)
        picked = files.join(self.chosen.select("path").distinct(), "path", "left_semi")
        decoded = keep(wb.decode_files(picked))
        self.cells = wb.cells_of(decoded).join(self.chosen.select("market", "feed", "path"), "path")
        self.status = wb.decode_status(decoded)
        self.headers = keep(detect_headers(self.cells, self.chosen, rules))
        self.columns = keep(pick_columns(self.cells, self.headers, rules))

    def rows(self, rule: FeedRule) -> DataFrame:
        ok = _usable_markets(self.columns, rule)
        hdr = self.headers.filter(F.col("sheet_idx").isNotNull())
        return data_rows(self.cells, hdr, self.columns, rule).join(ok, "market", "left_semi")

    def margin(self) -> DataFrame:
        r = self.rows(MARGIN).filter(F.col("date").isNotNull() & F.col("value").isNotNull())
        return align.dedup_keep_last(r.withColumn("orig_date", F.col("date")), ["value"], ["market"],
                                     ["orig_date", "row_idx"]).withColumnRenamed("value", "margin_debt")

    def exposure(self) -> DataFrame:
        r = self.rows(EXPOSURE).filter(F.col("date").isNotNull() & F.col("value").isNotNull())
        return align.resample_mean(r, "value", "naaim", keys=["market"])

    def sentiment(self) -> DataFrame:
        r = self.rows(SENTIMENT).filter(F.col("date").isNotNull() & F.col("bullish").isNotNull()
                                        & F.col("bearish").isNotNull())
        r = r.withColumn("spread", F.col("bullish") - F.col("bearish"))
        return align.resample_mean(r, "spread", "aaii_spread", keys=["market"])

    def series(self, feed: str) -> DataFrame:
        return {"margin": self.margin, "exposure": self.exposure, "sentiment": self.sentiment}[feed]()

    def feed_status(self, series: dict[str, DataFrame] | None = None) -> DataFrame:
        """Per market having any file and each feed: chosen path, first failing status, rows returned.

        ``series`` may give feeds whose series is stored already; then only these are reported.
        """
        series = series or {r.feed: self.series(r.feed) for r in self.rules}
        rules = [r for r in self.rules if r.feed in series]
        markets = _split_path(self.files).filter(F.col("market").isNotNull()).select("market").distinct()
        grid = markets.select("market", F.explode(F.array(*[F.lit(r.feed) for r in rules])).alias("feed"))
        vals = (self.columns.filter(F.col("role") != "date").groupBy("market", "feed")
                .agg(F.min(F.col("col_idx").isNotNull()).alias("has_cols")))
        counts = None
        for r in rules:
            c = series[r.feed].groupBy("market").agg(F.count(F.lit(1)).alias("n_rows")) \
                .withColumn("feed", F.lit(r.feed))
            counts = c if counts is None else counts.unionByName(c)
        t = (grid.join(self.chosen.select("market", "feed", "path"), ["market", "feed"], "left")
             .join(self.status, "path", "left")
             .join(self.headers.select("market", "feed", "found"), ["market", "feed"], "left")
             .join(vals, ["market", "feed"], "left")
             .join(counts, ["market", "feed"], "left"))
        optional = F.lit(False)
        for r in rules:
            if not r.header_required:
                optional = optional | (F.col("feed") == r.feed)
        status = (F.when(F.col("path").isNull(), "no_file")
                  .when(~F.coalesce(F.col("ok"), F.lit(False)), "bad_file")
                  .when(~optional & ~F.coalesce(F.col("found"), F.lit(False)), "no_header")
                  .when(~F.coalesce(F.col("has_cols"), F.lit(False)), "no_value_column")
                  .otherwise("ok"))
        return t.select("market", "feed", "path", status.alias("status"),
                        F.when(status == "ok", F.coalesce(F.col("n_rows"), F.lit(0))).otherwise(0)
                        .cast("long").alias("n_rows"))
