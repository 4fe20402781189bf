"""Entry points: one function per job, each taking (spark, base_dir) and returning a DataFrame.

``base_dir`` is the folder holding the raw tables as ``<name>.parquet``.  Jobs
that publish tables write them under ``out_dir`` (by default a fresh folder
below the session's checkpoint root) and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatpanel import sinks
from heatpanel.plans import analytics, html_jobs, ingest, nowcast, refetch, score, tactical, triggers, weights, workbook_jobs
from heatpanel.plans.feeds import Feeds
from heatpanel.session import materialize, scratch_path, stored
from heatpanel.sources import api_pages
from heatpanel.sources.tables import read_table
from heatpanel.spec import PANEL_COLUMNS, SIDE_COLUMNS

MONTHLY_COLUMNS = ["market", "date", *PANEL_COLUMNS]
SCORE_COLUMNS = ["market", "date", *score.PILLAR_NAMES, "heat_score", "regime"]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or scratch_path(spark, name)).rstrip("/")


# ---------------------------------------------------------------- ingest

def parse_api_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.parse_api_pages(read_table(spark, base_dir, "api_pages"))


def page_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected pages with their reason, written to a quarantine table."""
    q = ingest.page_quarantine(read_table(spark, base_dir, "api_pages"), read_table(spark, base_dir, "series_catalog"))
    return sinks.write_table(q, _out(spark, out_dir, "page_quarantine") + "/quarantine", partition=())


def latest_vintage_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.latest_vintage_observations(read_table(spark, base_dir, "api_pages"))


def select_catalog_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.select_catalog_series(read_table(spark, base_dir, "api_pages"),
                                        read_table(spark, base_dir, "series_catalog"))


def daily_macro_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return Feeds(spark, base_dir).daily


def series_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.series_coverage(Feeds(spark, base_dir).daily)


def data_freshness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.data_freshness(ingest.series_coverage(Feeds(spark, base_dir).daily))


def observation_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.observation_revisions(read_table(spark, base_dir, "api_pages"))


def macro_panel_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole ingest: quarantine, daily panel and month-end panel tables, overwritten per market.

    The month-end panel is built from the written daily table, so a rerun after
    a stop recomputes from a durable input and writes the same tables.
    """
    out = _out(spark, out_dir, "macro_panel_job")
    pages = read_table(spark, base_dir, "api_pages")
    catalog = read_table(spark, base_dir, "series_catalog")
    # bodies are parsed once; both tables come from the stored result
    checked = stored(api_pages.page_checks(pages, catalog).drop("body", "page_offset"), "checked-pages")
    sinks.write_table(api_pages.rejected_pages(checked), f"{out}/quarantine", partition=())
    daily = sinks.write_table(ingest.daily_macro_panel(checked, catalog), f"{out}/daily_panel")
    return sinks.write_table(ingest.month_end_panel(daily), f"{out}/month_end_panel").select(*MONTHLY_COLUMNS)


def series_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Month-end panel as one headed CSV per market, read back with the panel's types."""
    out = _out(spark, out_dir, "series_csv_export")
    panel = materialize(Feeds(spark, base_dir).monthly)
    sinks.write_csv_per_market(panel, f"{out}/csv", ["date", *PANEL_COLUMNS])
    # markets of earlier runs keep their files, but are no part of this export
    return sinks.read_series_csv(spark, f"{out}/csv", PANEL_COLUMNS).join(panel.select("market").distinct(), "market", "left_semi")


def nowcast_ragged_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimates of the latest months that late series still lack, with their uncertainty."""
    return nowcast.ragged_ends(Feeds(spark, base_dir).monthly)


def refetch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fewest requests that fetch everything lost to failed, truncated or missing pages."""
    return refetch.refetch_plan(read_table(spark, base_dir, "api_pages"), read_table(spark, base_dir, "series_catalog"))


# ---------------------------------------------------------------- html and workbooks

def html_first_table_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    from heatpanel.sources.html_pages import first_table_cells
    return first_table_cells(read_table(spark, base_dir, "html_pages"))


def html_value_parsing(spark: SparkSession, base_dir: str) -> DataFrame:
    from heatpanel.sources.html_pages import value_rows
    return value_rows(read_table(spark, base_dir, "html_pages"))


def html_monthly_series(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valuation and long-price pages to monthly series, a folder ``feed=<name>`` each, overwritten per market."""
    monthly = html_jobs.html_monthly_series(read_table(spark, base_dir, "html_pages"))
    return sinks.write_table(monthly, _out(spark, out_dir, "html_monthly_series"), partition=("feed", "market"))


def latest_workbook_per_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return Feeds(spark, base_dir).workbooks.chosen


def workbook_cell_table(spark: SparkSession, base_dir: str) -> DataFrame:
    from heatpanel.sources.workbooks import workbook_cells
    return workbook_cells(read_table(spark, base_dir, "workbook_files"))


def workbook_decode_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per .xlsx file: whether it decoded, and the error of a failed decode."""
    from heatpanel.sources.workbooks import decode_files, decode_status
    return decode_status(decode_files(read_table(spark, base_dir, "workbook_files")))


def workbook_header_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    return Feeds(spark, base_dir).workbooks.headers


def workbook_column_pick(spark: SparkSession, base_dir: str) -> DataFrame:
    return Feeds(spark, base_dir).workbooks.columns


def workbook_feed_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return Feeds(spark, base_dir).workbooks.feed_status()


def _workbook_job(spark, base_dir, out_dir, rule, name, column, workbooks=None):
    """Write one feed's series and status; without shared ``workbooks`` only that feed's files are decoded."""
    out = _out(spark, out_dir, name)
    wf = workbooks or workbook_jobs.WorkbookFeeds(read_table(spark, base_dir, "workbook_files"), (rule,), materialize)
    series = sinks.write_table(wf.series(rule.feed), f"{out}/{column}").select("market", "date", column)
    sinks.write_table(wf.feed_status({rule.feed: series}), f"{out}/status", partition=())
    return series


def margin_debt_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, workbooks=None) -> DataFrame:
    """Margin workbooks to the last debit balance of each month per market, with a status table."""
    return _workbook_job(spark, base_dir, out_dir, workbook_jobs.MARGIN, "margin_debt_job", "margin_debt", workbooks)


def exposure_survey_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, workbooks=None) -> DataFrame:
    """Exposure survey workbooks to the monthly mean of weekly readings per market."""
    return _workbook_job(spark, base_dir, out_dir, workbook_jobs.EXPOSURE, "exposure_survey_job", "naaim", workbooks)


def sentiment_spread_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, workbooks=None) -> DataFrame:
    """Sentiment survey workbooks to the monthly mean of weekly bullish minus bearish shares."""
    return _workbook_job(spark, base_dir, out_dir, workbook_jobs.SENTIMENT, "sentiment_spread_job", "aaii_spread", workbooks)


# ---------------------------------------------------------------- composite score

def side_source_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return Feeds(spark, base_dir).flags


def filled_score_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return f.filled.select("market", "date", *PANEL_COLUMNS, *SIDE_COLUMNS)


def signal_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return Feeds(spark, base_dir).signals


def signal_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return Feeds(spark, base_dir).percentiles


def heat_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The score history as one lazy plan from the raw tables (nothing written)."""
    return Feeds(spark, base_dir).scores


def heat_score_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship job: raw feeds to the score history table and one JSON history per market.

    Runs the ingest, HTML and workbook jobs first and scores from their written
    tables, so each stage restarts from durable inputs.  All outputs are
    overwritten per market.
    """
    out = _out(spark, out_dir, "heat_score_job")
    monthly = macro_panel_job(spark, base_dir, f"{out}/macro")
    html = html_monthly_series(spark, base_dir, f"{out}/html")
    wb = Feeds(spark, base_dir).workbooks
    sides = {
        **{column: html_jobs.feed_series(html, feed) for feed, column in html_jobs.FEED_COLUMNS.items()},
        "margin_debt": margin_debt_job(spark, base_dir, f"{out}/margin", wb),
        "naaim": exposure_survey_job(spark, base_dir, f"{out}/exposure", wb),
        "aaii_spread": sentiment_spread_job(spark, base_dir, f"{out}/sentiment", wb),
    }
    history = sinks.write_table(score.score_history(monthly, sides), f"{out}/score_history").select(*SCORE_COLUMNS)
    flags = score.side_source_flags(monthly, sides)
    docs = score.history_json(history, flags).select("market", score.history_document().alias("doc"))
    sinks.write_json_per_market(docs, f"{out}/history_json", "doc")
    return history


def current_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    return score.current_reading(Feeds(spark, base_dir).scores)


def history_json_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scored history per market as ordered JSON records, written as one document per market."""
    out = _out(spark, out_dir, "history_json_export")
    f = Feeds(spark, base_dir)
    back = sinks.write_table(score.history_json(f.scores, f.flags), f"{out}/history")
    sinks.write_json_per_market(back.select("market", score.history_document().alias("doc")), f"{out}/json", "doc")
    return back


def publish_scores(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Score the CSV series below ``csv_dir`` and write one history document per market.

    ``panel`` holds the month-end panel; each side series has a folder of its
    name, which is absent where no market has that source.
    """
    panel = sinks.read_series_csv(spark, f"{csv_dir}/panel", PANEL_COLUMNS)
    sides = {name: sinks.read_series_csv(spark, f"{csv_dir}/{name}", [name]) for name in SIDE_COLUMNS}
    history = score.history_json(materialize(score.score_history(panel, sides)), score.side_source_flags(panel, sides))
    documents = stored(history.select("market", score.history_document().alias("document")), "history-documents")
    sinks.write_json_per_market(documents, out_dir, "document")
    return documents


def publish_scores_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publication half of the monthly run: series as CSV files, then from these alone the history documents.

    Each run has a folder of CSV files of its own, so a source that a market has lost since is missing there.
    """
    out = _out(spark, out_dir, "publish_scores_job")
    csv = f"{out}/csv/{uuid.uuid4().hex[:12]}"
    f = Feeds(spark, base_dir)
    sinks.write_csv_per_market(f.monthly, f"{csv}/panel", ["date", *PANEL_COLUMNS])
    for name, series in f.sides.items():
        sinks.write_csv_per_market(series, f"{csv}/{name}", ["date", name])
    return publish_scores(spark, csv, f"{out}/history_json")


def pillar_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points each pillar adds to the heat score of every scored market-month, and its share."""
    return score.pillar_contributions(Feeds(spark, base_dir).percentiles)


def latest_score_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return score.latest_rows(Feeds(spark, base_dir).scores)


# ---------------------------------------------------------------- analytics

def regime_breadth_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.regime_breadth(Feeds(spark, base_dir).scores)


def regional_heat_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.regional_summary(Feeds(spark, base_dir).scores, read_table(spark, base_dir, "markets"))


def regime_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.regime_transitions(Feeds(spark, base_dir).scores)


def regime_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.regime_spells(Feeds(spark, base_dir).scores)


def heat_forward_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Feeds(spark, base_dir)
    return analytics.forward_returns(f.scores, _prices(f))


def market_heat_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.market_rank(Feeds(spark, base_dir).scores)


def _prices(f: Feeds) -> DataFrame:
    return score.with_price(f.filled).select("market", "date", "spx")


def historical_analogues(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five past months most like each market's latest reading, and the price change after them."""
    f = Feeds(spark, base_dir)
    return analytics.historical_analogues(f.scores, _prices(f))


def score_blocker_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pillars keep a market's months from being scored."""
    return analytics.score_blockers(Feeds(spark, base_dir).scores)


def signal_predictive_power(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each heat signal ranks markets by the price change that follows."""
    f = Feeds(spark, base_dir)
    return analytics.signal_power(f.percentiles, _prices(f))


def regime_price_triggers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prices at which each market's current regime would turn hotter or cooler."""
    f = Feeds(spark, base_dir)
    return triggers.price_triggers(f.filled, f.signals, f.percentiles, f.scores)


def weight_tuning_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year by year, the pillar weights that earlier years would have suggested, and how they did."""
    f = Feeds(spark, base_dir)
    return weights.tuned_weights(f.percentiles, _prices(f))


def signal_quantiles_cross_market(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.signal_quantiles(Feeds(spark, base_dir).signals)


# ---------------------------------------------------------------- tactical model

def _model(spark: SparkSession, base_dir: str) -> tactical.TacticalModel:
    return tactical.TacticalModel(tactical.filled_daily(Feeds(spark, base_dir).daily))


def credit_series_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    return tactical.credit_series_selection(tactical.filled_daily(Feeds(spark, base_dir).daily))


def forward_move_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return tactical.forward_move_labels(tactical.filled_daily(Feeds(spark, base_dir).daily))


def tactical_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return tactical.tactical_features(tactical.filled_daily(Feeds(spark, base_dir).daily))


def walk_forward_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).walk_forward_folds()


def fold_class_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).fold_class_check()


def fold_standardization(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).fold_standardization()


def fold_logistic_fits(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).fold_logistic_fits()


def walk_forward_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).walk_forward_auc()


def approx_walk_forward_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Walk-forward AUC from quantile sketches of each fold's scores, within 0.006 of the exact value."""
    return _model(spark, base_dir).walk_forward_auc(sketched=True)


def auc_confidence_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each market's walk-forward AUC could be luck, allowing for overlapping labels."""
    return _model(spark, base_dir).auc_confidence_bands()


def net_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).net_probability()


def feature_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _model(spark, base_dir).feature_contributions().drop("pos")


def tactical_report_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily API pages to one tactical report per market: report table, one JSON file each, and a status table."""
    out = _out(spark, out_dir, "tactical_report_job")
    model = _model(spark, base_dir)
    sinks.write_table(model.status(), f"{out}/status", partition=())
    back = sinks.write_table(model.report(), f"{out}/report", sort=()).select(
        "market", "as_of", "p_rally", "p_decline", "net", "auc_rally", "auc_decline", "contributions",
        "n_samples", "history_start", "credit_series", "asymmetry")
    sinks.write_json_per_market(tactical.report_json(back), f"{out}/json", "report")
    return back


def tactical_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often prices rose or fell by 5 % after each out-of-sample reading, over all markets."""
    return tactical.backtest(tactical.filled_daily(Feeds(spark, base_dir).daily))


def report_json_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "report_json_export")
    back = sinks.write_table(tactical.report_json(_model(spark, base_dir).report()), f"{out}/reports", sort=())
    sinks.write_json_per_market(back, f"{out}/json", "report")
    return back


__all__ = [n for n in dir() if not n.startswith("_")]


# ---------------------------------------------------------------- incremental, streaming, point in time

def incremental_page_ingest(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                            unit: str = "quarter", max_batches: int | None = None) -> DataFrame:
    """Apply API pages in fetch-time batches to a current observation table that survives restarts."""
    from heatpanel.streaming.observations import incremental_ingest
    state = _out(spark, state_dir, "incremental_page_ingest")
    return incremental_ingest(read_table(spark, base_dir, "api_pages"), read_table(spark, base_dir, "series_catalog"),
                              state, unit=unit, max_batches=max_batches)


def stream_observation_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """API pages read as a stream and upserted into the current observation table."""
    from heatpanel.streaming.observations import stream_upsert
    state = _out(spark, state_dir, "stream_observation_upsert")
    return stream_upsert(spark, f"{base_dir}/api_pages.parquet", read_table(spark, base_dir, "series_catalog"), state)


def stream_month_end_panel(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    from heatpanel.streaming.panels import stream_month_end_panel as run
    state = _out(spark, state_dir, "stream_month_end_panel")
    return run(spark, f"{base_dir}/api_pages.parquet", read_table(spark, base_dir, "series_catalog"), state)


def stream_fetch_failures(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    from heatpanel.streaming.panels import stream_fetch_failures as run
    return run(spark, f"{base_dir}/api_pages.parquet", _out(spark, state_dir, "stream_fetch_failures"))


def stream_stale_series_alerts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Series that had no usable page for more than 31 days, from pages read as a stream."""
    from heatpanel.streaming.alerts import stream_stale_series_alerts as run
    return run(spark, f"{base_dir}/api_pages.parquet", read_table(spark, base_dir, "series_catalog"),
               _out(spark, state_dir, "stream_stale_series_alerts"))


def point_in_time_month_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    from heatpanel.plans.vintages import point_in_time_month_panel as run
    return run(read_table(spark, base_dir, "api_pages"), read_table(spark, base_dir, "series_catalog"))


BENCHMARK_MARKET = "MK000000"


def hot_market_vintage_panel(spark: SparkSession, base_dir: str, market: str = BENCHMARK_MARKET) -> DataFrame:
    """Daily panel of the benchmark market from its refetch windows, with the coverage gaps that end before each date."""
    from heatpanel.plans.vintages import hot_market_panel
    return hot_market_panel(read_table(spark, base_dir, "api_pages"), read_table(spark, base_dir, "series_catalog"), market)


def expanding_percentile_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expanding percentile of every filled daily value per market and series (long form)."""
    from heatpanel.operators.windows import expanding_percentile_long
    return expanding_percentile_long(_filled_long(spark, base_dir), ["market", "series"]).select(
        "market", "series", "date", "pct")


def pooled_tactical_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """One tactical model per target over every market's standardised rows, with walk-forward AUC by date blocks."""
    return tactical.pooled_model(tactical.filled_daily(Feeds(spark, base_dir).daily))


def real_time_heat_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Look-ahead-free backtest: each month scored from the data fetched by that month's end."""
    from heatpanel.plans.vintages import real_time_heat_score as run
    return run(*[read_table(spark, base_dir, t) for t in ("api_pages", "series_catalog", "html_pages", "workbook_files")])


def score_revision_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which published scores each monthly run added, revised or withdrew."""
    from heatpanel.plans.vintages import run_months, score_revisions, scores_as_of
    pages, catalog, html, files = (read_table(spark, base_dir, t)
                                   for t in ("api_pages", "series_catalog", "html_pages", "workbook_files"))
    first, last = run_months(pages, html, files)
    return score_revisions(scores_as_of(pages, catalog, html, files, first, last), last)


def _filled_long(spark: SparkSession, base_dir: str) -> DataFrame:
    from heatpanel.operators.align import forward_fill
    filled = forward_fill(Feeds(spark, base_dir).daily, list(PANEL_COLUMNS), keys=["market"])
    pairs = ", ".join(f"'{c}', `{c}`" for c in PANEL_COLUMNS)
    return (filled.select("market", "date", F.expr(f"stack({len(PANEL_COLUMNS)}, {pairs}) as (series, value)"))
            .filter(F.col("value").isNotNull()))


def approx_expanding_percentile_daily(spark: SparkSession, base_dir: str, tolerance: float = 0.009) -> DataFrame:
    """Expanding percentile of the filled daily series, within 100 * tolerance points, in Spark only.

    Uses the dyadic block decomposition without its smallest blocks (see
    ``windows.expanding_percentile_blocks``); n and ties are exact.
    """
    from heatpanel.operators.windows import expanding_percentile_blocks
    return expanding_percentile_blocks(_filled_long(spark, base_dir), ["market", "series"],
                                       tolerance=tolerance).select("market", "series", "date", "pct")
