"""Extending the stored metrics by new days without reading their history.

Next to the metrics lies a tail: for each printing its last observations, its peak and how
many observations it has had. New days are computed from the new rows and the tail alone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import pct_change
from tidemark.operators import checks as C
from tidemark.operators.series import movement_metrics
from tidemark.plans import analyses
from tidemark.schemas import METRIC_COLUMNS
from tidemark.session import materialize
from tidemark.sources.sinks import finish_replacement, overwrite_table, replace_days
from tidemark.sources.versions import VersionedTables

# Observations that a new row looks back on: the longest frame less the row itself.
TAIL_ROWS = 29

_KEY = "card_printing_key"

def _in_order() -> Column:
    """A group's observations in order of day and price."""
    return F.array_sort(F.collect_list(F.struct("price_date", "market_price")))


def tail_of(population: DataFrame) -> DataFrame:
    """The tail of a whole history: one row per printing, ``recent`` in order of day and price."""
    newest_first = Window.partitionBy(_KEY).orderBy(F.desc("price_date"), F.desc("market_price"))
    every = Window.partitionBy(_KEY)
    ranked = population.select(
        _KEY,
        "price_date",
        "market_price",
        F.row_number().over(newest_first).alias("_back"),
        F.count("*").over(every).alias("_count"),
        F.max("market_price").over(every).alias("_peak"),
    )
    return ranked.where(F.col("_back") <= TAIL_ROWS).groupBy(_KEY).agg(
        _in_order().alias("recent"), F.max("_count").alias("observations"), F.max("_peak").alias("peak")
    )


def metrics_after(new: DataFrame, tail: DataFrame) -> DataFrame:
    """The metrics of new population rows, all later than the tail, as a full rebuild would give them."""
    seen = tail.join(new.select(_KEY).distinct(), _KEY, "left_semi")
    carried = ["days_since_set_release", "is_set_cohort_eligible"]
    rows = new.select(_KEY, "price_date", "market_price", *carried, F.lit(True).alias("_new"))
    earlier = seen.select(_KEY, F.inline("recent")).withColumn("_new", F.lit(False))
    computed = movement_metrics(rows.unionByName(earlier, allowMissingColumns=True)).where("_new")
    before = seen.select(_KEY, "peak", (F.col("observations") - F.size("recent")).alias("_earlier"))
    joined = computed.join(before, _KEY, "left")
    peak = F.greatest("running_peak_price", "peak")
    whole = joined.withColumns(
        {
            "running_peak_price": peak,
            "pct_below_running_peak": pct_change(F.col("market_price"), peak),
            "observation_number": F.col("observation_number") + F.coalesce("_earlier", F.lit(0)),
        }
    )
    return whole.select(*METRIC_COLUMNS)


def tail_after(new: DataFrame, tail: DataFrame) -> DataFrame:
    """The tail with new population rows, all later than it, taken in."""
    added = new.groupBy(_KEY).agg(
        _in_order().alias("_rows"), F.count("*").alias("_count"), F.max("market_price").alias("_peak")
    )
    none = F.array().cast(tail.schema["recent"].dataType)
    rows = F.concat(F.coalesce("recent", none), F.coalesce("_rows", none))
    return tail.join(added, _KEY, "full").select(
        _KEY,
        F.slice(rows, F.greatest(F.size(rows) - TAIL_ROWS, F.lit(0)) + 1, TAIL_ROWS).alias("recent"),
        (F.coalesce("observations", F.lit(0)) + F.coalesce("_count", F.lit(0))).alias("observations"),
        F.greatest("peak", "_peak").alias("peak"),
    )


@dataclass(frozen=True)
class StoredMetrics:
    """The metrics table at ``path``, one partition per day, with its tail in ``tables``."""

    tables: VersionedTables
    path: str

    def rebuild(self, population: DataFrame, until: dt.date | None) -> None:
        """Replace the metrics by those of ``population``, whose fact is loaded ``until`` that day."""
        metrics = movement_metrics(population).select(*METRIC_COLUMNS)
        overwrite_table(metrics, self.path, partition_by="price_date")
        self._publish(tail_of(population), until)

    def loaded_until(self) -> dt.date | None:
        """The last day of the fact that the stored metrics cover; None before the first one."""
        mark = self.tables.read("metrics_loaded")
        return mark.first()["until"] if mark is not None else None

    def extend(self, population: DataFrame, until: dt.date | None) -> DataFrame:
        """Add the metrics of the days after :meth:`loaded_until`; returns the added rows.

        Only those days of ``population`` are read. A run that stopped half way
        replaces the days that it had begun; a repeated run adds nothing.
        """
        spark = self.tables.spark
        finish_replacement(spark, self.path)
        mark = self.loaded_until()
        new = population if mark is None else population.where(F.col("price_date") > F.lit(mark))
        new = materialize(new.select(_KEY, "price_date", "market_price", "days_since_set_release", "is_set_cohort_eligible"), spark, "new-days")
        tail = self.tables.read("metrics_tail")
        if tail is None:
            tail = tail_of(new.limit(0))
        added = materialize(metrics_after(new, tail), spark, "new-metrics")
        if not added.isEmpty():
            replace_days(added, self.path)
        if until is not None and (mark is None or until > mark):
            self._publish(tail_after(new, tail), until)
        return added

    def _publish(self, tail: DataFrame, until: dt.date | None) -> None:
        loaded = self.tables.spark.createDataFrame([(until,)], "until date")
        self.tables.publish([self.tables.write("metrics_tail", tail), self.tables.write("metrics_loaded", loaded)])


def bound_checks(metrics: DataFrame) -> DataFrame:
    """Outcome of both move bounds on some metric rows (warnings)."""
    rules = [
        C.Rule("pct_change_1d", "material_bounds", C.WARN, failing=analyses.daily_move_out_of_bounds()),
        C.Rule("pct_change_7d", "material_bounds", C.WARN, failing=analyses.weekly_move_out_of_bounds()),
    ]
    return C.summarize([C.TableChecks("price_metrics", metrics, rules=rules)])
