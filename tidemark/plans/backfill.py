"""Filling the feed's missing days from archive documents, and what that gains."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import checks as C
from tidemark.plans import quality
from tidemark.plans.warehouse import Warehouse
from tidemark.session import bounded_broadcast, materialize
from tidemark.sources import documents, landing, sinks

COUNTS = ["fact_rows", "changes_1d", "changes_7d"]
REBUILT_TABLES = ("daily_price_fact", "price_metrics")


def _day_counts(wh: Warehouse, when: str) -> DataFrame:
    """Rows of the fact and known changes of the metrics for each day."""
    fact = wh.fact.groupBy("price_date").agg(F.count("*").alias(f"fact_rows_{when}"))
    changes = wh.metrics.groupBy("price_date").agg(
        F.count("pct_change_1d").alias(f"changes_1d_{when}"), F.count("pct_change_7d").alias(f"changes_7d_{when}")
    )
    return fact.join(changes, "price_date", "left")


def backfill(wh: Warehouse, path: str) -> DataFrame:
    """Land the days that only documents have, rebuild fact and metrics, and compare them day by day.

    Below ``path``, ``feed`` holds the landed days, ``fact`` and ``metrics`` the rebuilt
    tables, ``checks`` the outcome of their declared checks, and ``unreadable`` the documents
    that could not be parsed. A day is landed whole and once: a run after a stopped one
    lands what is still missing, and a run with nothing to land returns no rows.
    """
    spark, feed = wh.raw.prices.sparkSession, f"{path}/feed"
    docs = wh.raw.price_docs
    unreadable = documents.quarantined_documents(docs).where("reason = 'unreadable'")
    sinks.overwrite_table(unreadable, f"{path}/unreadable")

    known, earlier = wh.raw.prices, landing.existing_feed(spark, feed)
    if earlier is not None:
        # A fixed copy, since the folder grows below.
        known = known.unionByName(materialize(earlier.select(*known.columns), spark, "landed-before"))
    rows = landing.rows_to_land(documents.read_archive_prices(docs, with_landed_at=True), known)
    landed = materialize(landing.land_prices(rows, feed).select(*known.columns), spark, "landed")

    after = replace(wh.with_prices(known.unionByName(landed)), write_once=True)
    # Days are landed whole, so the fact without them is the one from before.
    landed_days = bounded_broadcast(landing.landed_days(landed), landing.MAX_CALENDAR_DAYS)
    before = wh.with_models(fact_enriched=after.fact_enriched.join(landed_days, "price_date", "left_anti"))
    # Both tables are rebuilt series by series, as the rows lie, which stores long keys once.
    sinks.overwrite_table(after.fact, f"{path}/fact")
    sinks.overwrite_table(after.metrics, f"{path}/metrics")
    after = after.with_models(
        staged_with_landing=after.staged_with_landing,
        fact_enriched=after.fact_enriched,
        metrics_enriched=spark.read.schema(after.metrics.schema).parquet(f"{path}/metrics"),
    )
    declared = [checks for checks in quality.model_checks(after) if checks.table in REBUILT_TABLES]
    sinks.overwrite_table(C.summarize(declared), f"{path}/checks")

    n_landed = landed.groupBy("price_date").agg(F.count("*").alias("n_landed_rows"))
    days = n_landed.join(_day_counts(before, "before"), "price_date", "full").join(_day_counts(after, "after"), "price_date", "full")
    names = [f"{count}_{when}" for count in COUNTS for when in ("before", "after")]
    days = days.select("price_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_landed_rows", *names)])
    changed = [F.col(f"{count}_before") != F.col(f"{count}_after") for count in COUNTS]
    return days.where(reduce(lambda a, b: a | b, changed, F.col("n_landed_rows") > 0))
