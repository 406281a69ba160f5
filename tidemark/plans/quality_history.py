"""Results of the daily checks, kept for each price day.

A failure can thus be dated, and a day is checked again only when it or an earlier day of
the feed has changed (metrics look back, so a late day can change those after it).
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import checks as C
from tidemark.plans import analyses
from tidemark.plans.warehouse import Warehouse
from tidemark.session import materialize
from tidemark.sources.sinks import finish_replacement, read_table_or_none, replace_days
from tidemark.sources.versions import VersionedTables

RESULT_COLUMNS = ["check_name", "price_date", "n_rows", "failures", "status"]


def _rows_by_day(rows: DataFrame, failing: dict[str, Column], severity: str) -> DataFrame:
    """Failing rows of each day, for several checks in one pass."""
    counts = [F.count_if(condition).alias(f"_f{k}") for k, condition in enumerate(failing.values())]
    days = rows.groupBy("price_date").agg(F.count("*").alias("n_rows"), *counts)
    results = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(f"_f{k}").alias("failures")) for k, name in enumerate(failing)])
    return _with_status(days.select("price_date", "n_rows", F.inline(results)), severity)


def _repeats_by_day(rows: DataFrame, name: str, *key: str) -> DataFrame:
    """Keys that repeat within each day.

    Rows are dealt by series, not by day and series: neighbours stay together, and their long
    keys take little space.
    """
    keys = rows.select("price_date", *key).repartition(*key).groupBy("price_date", *key).agg(F.count("*").alias("_copies"))
    days = keys.groupBy("price_date").agg(F.sum("_copies").alias("n_rows"), F.count_if(F.col("_copies") > 1).alias("failures"))
    return _with_status(days.withColumn("check_name", F.lit(name)), C.ERROR)


def _with_status(days: DataFrame, severity: str) -> DataFrame:
    return days.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise(severity)).select(*RESULT_COLUMNS)


def results_by_day(wh: Warehouse, since=None) -> DataFrame:
    """One row per check and day, for the days from ``since`` on (default: all)."""
    if since is not None and wh.raw.prices.where(F.col("price_date") < F.lit(since)).isEmpty():
        since = None  # All days: every check can use the same models.

    def recent(rows: DataFrame) -> DataFrame:
        return rows if since is None else rows.where(F.col("price_date") >= F.lit(since))

    # Models that look at one day alone are built from the recent feed; metrics need what lies before.
    day_wise = wh if since is None else replace(wh, raw=replace(wh.raw, prices=recent(wh.raw.prices)))
    key = "card_printing_key"
    nulls = {f"prices.{c}:not_null": F.col(c).isNull() for c in ("productId", "subTypeName")}
    bounds = {
        "build_price_metrics.pct_change_1d:between": analyses.daily_move_out_of_bounds(),
        "build_price_metrics.pct_change_7d:between": analyses.weekly_move_out_of_bounds(),
    }
    metrics = recent(wh.metrics)
    parts = [
        _rows_by_day(day_wise.raw.prices, nulls, C.ERROR),
        _repeats_by_day(day_wise.staged_prices, "stage_prices:unique", "product_id", "printing_type"),
        _repeats_by_day(day_wise.snapshots, "price_snapshots:unique", key),
        _repeats_by_day(day_wise.fact, "build_daily_price_fact:unique", key),
        _repeats_by_day(metrics, "build_price_metrics:unique", key),
        _rows_by_day(metrics, bounds, C.WARN),
    ]
    return reduce(DataFrame.unionByName, parts)


def first_changed_day(prices: DataFrame, known: DataFrame | None):
    """The earliest day whose rows are not those of ``known`` marks, with the marks of all days."""
    row_hash = F.xxhash64(*prices.columns).cast("decimal(38,0)")
    marks = materialize(
        prices.groupBy("price_date").agg(F.count("*").alias("n"), F.sum(row_hash).alias("content")), prices.sparkSession, "day-marks"
    )
    changed = marks if known is None else marks.exceptAll(known).unionByName(known.exceptAll(marks))
    return changed.agg(F.min("price_date")).first()[0], marks


def update_history(wh: Warehouse, root: str) -> DataFrame:
    """Check what has changed in the feed since the last update; returns the whole history.

    ``wh.metrics`` may be a stored table (``wh.with_models(metrics=...)``), of which only
    the changed days are then read. After a change of the catalog, start a new history.
    """
    spark: SparkSession = wh.raw.prices.sparkSession
    path, tables = f"{root}/results", VersionedTables(spark, f"{root}/state")
    finish_replacement(spark, path)
    since, marks = first_changed_day(wh.raw.prices, tables.read("day_marks"))
    if since is not None:
        replace_days(results_by_day(wh, since), path)
        tables.publish([tables.write("day_marks", marks)])
    stored = read_table_or_none(spark, path)
    if stored is None:
        return results_by_day(wh).limit(0)
    return stored.join(F.broadcast(marks.select("price_date")), "price_date", "left_semi").select(*RESULT_COLUMNS)
