"""Loading the fact: high-water-mark increments, replays, restatements and parity.

The lazy forms here describe what a table holds after a load; the sinks in
``tidemark.sources.sinks`` perform the same loads against stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import FACT_COLUMNS
from tidemark.session import bounded_broadcast, deal, materialize

# Largest number of landing days or dates broadcast as a lookup (a century of days).
MAX_DAYS = 40_000


def incremental_fact_load(target: DataFrame, source: DataFrame) -> DataFrame:
    """The target after appending source rows strictly newer than its greatest date.

    An empty target takes every source row (first run). Source rows on or
    before the mark are not added, so days landed late stay missing. The
    mark is an uncorrelated scalar subquery, evaluated once.
    """
    mark = target.agg(F.max("price_date")).scalar()
    newer = source.where(F.coalesce(F.col("price_date") > mark, F.lit(True)))
    return target.select(*FACT_COLUMNS).unionByName(newer.select(*FACT_COLUMNS))


def replay_daily_increments(fact: DataFrame) -> DataFrame:
    """The fact a daily high-water-mark load would hold after every landing day.

    ``fact`` must carry ``landed_at``. Applying the landing days in order,
    the mark before day ``L`` is the greatest price date of all earlier
    landing days' fact rows (the mark only moves to a batch's own maximum),
    so a row of day ``L`` is kept when its date is above the running maximum
    of the earlier days. That running maximum is computed over one row per
    landing day, written once, then attached with a broadcast join.
    """
    rows = fact.withColumn("_landing_day", F.to_date("landed_at"))
    per_day = rows.groupBy("_landing_day").agg(F.max("price_date").alias("_day_max"))
    earlier = Window.orderBy("_landing_day").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.select("_landing_day", F.max("_day_max").over(earlier).alias("_mark"))
    marks = materialize(marks, fact.sparkSession, "landing-marks")
    kept = rows.join(bounded_broadcast(marks, MAX_DAYS), "_landing_day").where(
        F.col("_mark").isNull() | (F.col("price_date") > F.col("_mark"))
    )
    return kept.select(*FACT_COLUMNS)


def restate_fact_days(target: DataFrame, batch: DataFrame, dealt_by: str = "card_printing_key") -> DataFrame:
    """The target after upserting ``batch`` by printing and day.

    Target rows whose key is in the batch are replaced; the rest of each
    touched day stays; new keys are added. Identical batch rows count once;
    a key that still repeats fails the query when it runs (the batch is a
    few days of documents, so the per-key count is cheap).

    ``dealt_by`` names a column of both that is the same for all rows of a printing. The
    batch's keys are brought to the target by it, so a target that lies dealt by it stays where it is.
    """
    keys = ["card_printing_key", "price_date"]
    batch = batch.select(*dict.fromkeys([*FACT_COLUMNS, dealt_by])).dropDuplicates()
    copies = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    repeated = F.when(F.col("_copies") > 1, F.raise_error(F.lit("restatement batch repeats a printing-day key")))
    batch = batch.withColumn("_copies", copies).where(F.coalesce(repeated, F.lit(True))).drop("_copies")
    restated = batch.where(F.col("price_date").isNotNull()).select(F.col(dealt_by).alias("_dealt_by"), *keys)
    restated = deal(restated, "_dealt_by").groupBy("_dealt_by").agg(F.collect_set(F.struct(*keys)).alias("_restated"))
    is_restated = F.coalesce(F.array_contains("_restated", F.struct(*keys)), F.lit(False))
    kept = target.join(restated, F.col(dealt_by) == F.col("_dealt_by"), "left").where(~is_restated)
    return kept.select(*FACT_COLUMNS).unionByName(batch.select(*FACT_COLUMNS))


def _content_by_day(table: DataFrame, side: str) -> DataFrame:
    """Row count and hash sum of each day; nulls are hashed too, so that a value keeps its column."""
    row_hash = F.xxhash64(*table.columns, *[F.col(c).isNull() for c in table.columns]).cast("decimal(38,0)")
    return table.groupBy("price_date").agg(F.struct(F.count("*").alias("n"), F.sum(row_hash).alias("h")).alias(side))


def table_parity(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Row counts and multiset differences of two daily tables with the same columns.

    Rows meet only on days whose content differs. There, one aggregation over a tagged
    union gives the copies of each distinct row on each side; the differences count surplus
    copies. Nulls compare equal.
    """
    cols = full.columns
    both = _content_by_day(full, "f").join(
        _content_by_day(incremental, "i").withColumnRenamed("price_date", "_day"), F.col("price_date").eqNullSafe(F.col("_day")), "full"
    )
    days = materialize(
        both.select(
            F.coalesce("price_date", "_day").alias("_day"),
            F.coalesce("f.n", F.lit(0)).alias("nf"),
            F.coalesce("i.n", F.lit(0)).alias("ni"),
            F.col("f").eqNullSafe(F.col("i")).alias("_same"),
        ),
        full.sparkSession,
        "parity-days",
    )
    other = bounded_broadcast(days.where(~F.col("_same")).select("_day"), MAX_DAYS)

    def differing(table: DataFrame, in_full: int) -> DataFrame:
        rows = table.select(*cols, F.lit(in_full).alias("_in_full"), F.lit(1 - in_full).alias("_in_incr"))
        return rows.join(other, F.col("price_date").eqNullSafe(F.col("_day")), "left_semi")

    per_row = differing(full, 1).unionByName(differing(incremental, 0)).groupBy(*cols).agg(
        F.sum("_in_full").alias("nf"), F.sum("_in_incr").alias("ni")
    )

    def total(count) -> Column:
        return F.coalesce(F.sum(count), F.lit(0)).cast("long")

    rows = days.agg(total("nf").alias("full_rows"), total("ni").alias("incremental_rows"))
    surplus = per_row.agg(
        total(F.greatest(F.col("nf") - F.col("ni"), F.lit(0))).alias("only_in_full"),
        total(F.greatest(F.col("ni") - F.col("nf"), F.lit(0))).alias("only_in_incremental"),
    )
    return rows.crossJoin(surplus).withColumn("in_parity", (F.col("only_in_full") == 0) & (F.col("only_in_incremental") == 0))


def late_landed_days(prices: DataFrame) -> DataFrame:
    """Feed days that landed behind the high-water mark.

    For each price date: its first landing time, and the mark, the greatest
    price date among rows landed strictly before that time. Rows are first
    reduced to one per (price date, landing time); the as-of lookup of the
    mark is a running maximum over those few rows, ordered by time, with
    lookups sorted before data at equal times so that "strictly before" holds.
    """
    pairs = prices.groupBy("price_date", "landed_at").agg(F.count(F.lit(1)).alias("_n"))
    per_date = pairs.groupBy("price_date").agg(
        F.min("landed_at").alias("first_landed_at"), F.sum("_n").cast("long").alias("n_rows")
    )
    per_time = pairs.groupBy("landed_at").agg(F.max("price_date").alias("_max_date"))
    events = per_date.select(
        F.col("first_landed_at").alias("_t"),
        F.lit(0).alias("_kind"),
        "price_date",
        "first_landed_at",
        "n_rows",
        F.lit(None).cast("date").alias("_max_date"),
    ).unionByName(
        per_time.select(
            F.col("landed_at").alias("_t"),
            F.lit(1).alias("_kind"),
            F.lit(None).cast("date").alias("price_date"),
            F.lit(None).cast("timestamp_ntz").alias("first_landed_at"),
            F.lit(None).cast("long").alias("n_rows"),
            "_max_date",
        )
    )
    w = Window.orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    marked = events.withColumn("mark_date", F.max("_max_date").over(w)).where(F.col("_kind") == 0)
    return marked.where(F.col("mark_date") >= F.col("price_date")).select(
        "price_date", "first_landed_at", "mark_date", "n_rows"
    )
