"""Gap-aware movement metrics over daily, possibly gappy, series.

All expressions share one window specification (partition by series,
order by date), so Spark plans a single exchange, a single sort and a
single Window operator for all of them. Frames count observations, not
days; the day-aware changes are gated on the actual date distance.
A series has at most one row per day, which bounds each window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import cents, pct_change_cents


def movement_metrics(
    df: DataFrame,
    key: str | list[str] = "card_printing_key",
    date: str = "price_date",
    value: str = "market_price",
    short_frame: int = 7,
    long_frame: int = 30,
    material_floor: float = 1.0,
) -> DataFrame:
    """Append lags, moving averages, running peak, drawdown and day-aware changes.

    Output columns: ``prev_day_price``, ``prev_week_price``, ``moving_avg_7d``,
    ``moving_avg_30d``, ``running_peak_price``, ``observation_number``,
    ``pct_change_1d``, ``pct_change_7d``, ``pct_below_running_peak``,
    ``is_move_material``, ``days_since_prev_observation``, ``is_consecutive_day``.
    Rows with a null value should be removed first: they would otherwise be
    observations without a price rather than gaps.
    """
    # The value breaks ties, so rows of a repeated (series, day) key, which a
    # passing build never has, still come out in a deterministic order.
    w = Window.partitionBy(key).orderBy(date, value)
    p = F.col(value)
    to_date = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def moving_avg(frame: int):
        rows = w.rowsBetween(-(frame - 1), Window.currentRow)
        return F.try_divide(F.sum("_c").over(rows) / F.lit(100.0), F.count("_c").over(rows))

    # One Window operator: lags, running aggregates and short sliding sums,
    # all over whole cents held in longs (cheap to add, exact).
    running = df.withColumn("_c", cents(p)).select(
        "*",
        F.lag(p, 1).over(w).alias("prev_day_price"),
        F.lag(p, short_frame).over(w).alias("prev_week_price"),
        F.lag("_c", 1).over(w).alias("_prev_c"),
        F.lag("_c", short_frame).over(w).alias("_week_c"),
        F.max(p).over(to_date).alias("running_peak_price"),
        F.max("_c").over(to_date).alias("_peak_c"),
        F.row_number().over(w).cast("long").alias("observation_number"),
        F.datediff(F.col(date), F.lag(date, 1).over(w)).cast("long").alias("days_since_prev_observation"),
        F.datediff(F.col(date), F.lag(date, short_frame).over(w)).cast("long").alias("_days_since_week_obs"),
        moving_avg(short_frame).alias("moving_avg_7d"),
        moving_avg(long_frame).alias("moving_avg_30d"),
    )
    out = running
    internal = {"_c", "_prev_c", "_week_c", "_peak_c", "_days_since_week_obs"}
    return out.select(
        *[c for c in out.columns if c not in internal],
        F.when(F.col("days_since_prev_observation") == 1, pct_change_cents("_c", "_prev_c")).alias("pct_change_1d"),
        F.when(F.col("_days_since_week_obs") == short_frame, pct_change_cents("_c", "_week_c")).alias("pct_change_7d"),
        pct_change_cents("_c", "_peak_c").alias("pct_below_running_peak"),
        F.coalesce(F.col("prev_day_price") >= material_floor, F.lit(False)).alias("is_move_material"),
        F.coalesce(F.col("days_since_prev_observation") == 1, F.lit(False)).alias("is_consecutive_day"),
    )


def calendar_gaps(df: DataFrame, date: str = "price_date") -> DataFrame:
    """Feed-wide calendar gaps: consecutive distinct dates more than one day apart.

    The distinct dates are aggregated first (one row per day), so the
    unpartitioned ordering window runs over a calendar, not over the data.
    Output: ``prev_date``, ``price_date``, ``gap_days``.
    """
    days = df.select(F.col(date).alias("price_date")).where(F.col("price_date").isNotNull()).distinct()
    w = Window.orderBy("price_date")
    return (
        days.select(F.lag("price_date").over(w).alias("prev_date"), "price_date")
        .withColumn("gap_days", F.datediff("price_date", "prev_date").cast("long"))
        .where(F.col("gap_days") > 1)
        .select("prev_date", "price_date", "gap_days")
    )
