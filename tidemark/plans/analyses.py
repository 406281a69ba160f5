"""Median-based analyses of the fact and metric tables.

Every analysis aggregates with built-in functions. Medians are exact
(``median`` over integer cents, whose buffer is one counter per distinct
price) unless the name says approximate. Small result frames are combined
with windows over a handful of rows, never with cross joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import (
    AGE_BUCKETS,
    age_bucket,
    approx_distinct,
    approx_median_of_cents,
    median_of_cents,
    pct_change,
    price_band,
)
from tidemark.operators.series import calendar_gaps
from tidemark.plans.warehouse import MAX_BROADCAST_PRODUCTS
from tidemark.session import bounded_broadcast, materialize

# Largest number of calendar days a per-day lookup may hold to be broadcast (a century).
CALENDAR_ROWS = 40_000


def _mean(c: str):
    """Exact mean of a money column as a double: decimal sum over the count."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def _decay_rows(metrics: DataFrame) -> DataFrame:
    """Cohort-eligible metric rows aged 0 to 364 days, with their age bucket."""
    return (
        metrics.where(F.col("is_set_cohort_eligible"))
        .withColumn("age_bucket", age_bucket("days_since_set_release"))
        .where(F.col("age_bucket").isNotNull())
    )


def _index_to_first_bucket(cells: DataFrame, group: str) -> DataFrame:
    """Add ``index_value`` = 100 * median / the group's '0-29' median."""
    w = Window.partitionBy(group)
    base = F.max(F.when(F.col("age_bucket") == AGE_BUCKETS[0], F.col("median_price"))).over(w)
    return cells.withColumn("_base", base).withColumn(
        "index_value", F.try_divide(F.lit(100.0) * F.col("median_price"), F.col("_base"))
    )


def _decay_index(cells: DataFrame) -> DataFrame:
    indexed = _index_to_first_bucket(cells, "rarity_tier")
    w = Window.partitionBy("rarity_tier")
    last = F.max(F.when(F.col("age_bucket") == AGE_BUCKETS[-1], F.col("median_price"))).over(w)
    return indexed.withColumn(
        "change_pct", F.lit(100.0) * (F.try_divide(last, F.col("_base")) - F.lit(1.0))
    ).select("rarity_tier", "age_bucket", "n_rows", "median_price", "index_value", "change_pct")


def release_decay_index(metrics: DataFrame) -> DataFrame:
    """Median market price per rarity tier and release-age bucket, indexed to 100 at '0-29'.

    Daily rows are pooled; ages of 365 days or more are left out on purpose.
    ``change_pct`` is the '180-364' median against the '0-29' median.
    Expects metric rows carrying ``rarity_tier``.
    """
    cells = (
        _decay_rows(metrics)
        .groupBy("rarity_tier", "age_bucket")
        .agg(F.count(F.lit(1)).alias("n_rows"), median_of_cents("market_price").alias("median_price"))
    )
    return _decay_index(cells)


def approx_release_decay_index(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``release_decay_index`` with approximate medians for very large histories.

    Each median is a market price whose rank is within ``1/accuracy`` of the
    exact median's rank; the aggregation buffer is a bounded quantile sketch.
    """
    cells = (
        _decay_rows(metrics)
        .groupBy("rarity_tier", "age_bucket")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            approx_median_of_cents("market_price", accuracy).alias("median_price"),
        )
    )
    return _decay_index(cells)


def decay_display(index: DataFrame) -> DataFrame:
    """The decay index for display: tiers as rows, age buckets as columns of index values."""
    # change_pct is the same on every row of a tier, so it can be a grouping column.
    return index.groupBy("rarity_tier", "change_pct").pivot("age_bucket", AGE_BUCKETS).agg(F.first("index_value")).select(
        "rarity_tier", *AGE_BUCKETS, "change_pct"
    )


def cohort_release_decay(metrics: DataFrame) -> DataFrame:
    """Release decay over a fixed cohort: printings observed in all four age buckets.

    The bucket set of a printing is found with a window over that printing's
    own rows (at most one per day), so no join back is needed.
    """
    rows = _decay_rows(metrics).withColumn(
        "_n_buckets", F.size(F.collect_set("age_bucket").over(Window.partitionBy("card_printing_key")))
    )
    cells = (
        rows.where(F.col("_n_buckets") == len(AGE_BUCKETS))
        .groupBy("rarity_tier", "age_bucket")
        .agg(
            F.count_distinct("card_printing_key").alias("n_printings"),
            F.count(F.lit(1)).alias("n_rows"),
            median_of_cents("market_price").alias("median_price"),
        )
    )
    return _index_to_first_bucket(cells, "rarity_tier").select(
        "rarity_tier", "age_bucket", "n_printings", "n_rows", "median_price", "index_value"
    )


def bucket_population(metrics: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct printings and rows per tier and age bucket, 365+ included.

    Exposes the composition bias of the pooled decay index.
    """
    rows = (
        metrics.where(F.col("is_set_cohort_eligible") & (F.col("days_since_set_release") >= 0))
        .withColumn("age_bucket", age_bucket("days_since_set_release", with_tail=True))
    )
    distinct = approx_distinct("card_printing_key") if approximate else F.count_distinct("card_printing_key")
    return rows.groupBy("rarity_tier", "age_bucket").agg(
        distinct.alias("n_printings"), F.count(F.lit(1)).alias("n_rows")
    )


def sealed_vs_single_decay(snapshots: DataFrame) -> DataFrame:
    """Median price by release age for sealed goods against single cards."""
    cells = (
        snapshots.where(F.col("has_market_price") & F.col("is_set_cohort_eligible"))
        .withColumn("age_bucket", age_bucket("days_since_set_release"))
        .where(F.col("age_bucket").isNotNull())
        .withColumn("product_kind", F.when(F.col("is_sealed_product"), "sealed").otherwise("single"))
        .groupBy("product_kind", "age_bucket")
        .agg(F.count(F.lit(1)).alias("n_rows"), median_of_cents("market_price").alias("median_price"))
    )
    return _index_to_first_bucket(cells, "product_kind").select(
        "product_kind", "age_bucket", "n_rows", "median_price", "index_value"
    )


def set_release_curves(metrics: DataFrame) -> DataFrame:
    """Per set, the median price by weeks since its release, indexed to 100 in the release week.

    Weeks without rows are left out. The index is null for sets without a priced release
    week. Expects metric rows carrying ``set_id``.
    """
    weeks = F.floor(F.col("days_since_set_release") / 7).alias("weeks_since_release")
    cells = metrics.where(F.col("is_set_cohort_eligible") & F.col("days_since_set_release").isNotNull()).groupBy("set_id", weeks).agg(
        F.count_distinct("card_printing_key").alias("n_printings"),
        F.count(F.lit(1)).alias("n_rows"),
        median_of_cents("market_price").alias("median_price"),
    )
    base = F.max(F.when(F.col("weeks_since_release") == 0, F.col("median_price"))).over(Window.partitionBy("set_id"))
    return cells.withColumn("index_value", F.try_divide(F.lit(100.0) * F.col("median_price"), base))


def sealed_single_premium(snapshots: DataFrame, products: DataFrame, singles: DataFrame) -> DataFrame:
    """Median price of sealed goods over that of single cards, per set and release age.

    Single cards count if they are eligible for analysis. Ages at which a set has only one
    of the two kinds are left out.
    """
    sealed = products.where("is_sealed_product").select("product_id", "set_id")
    compared = sealed.unionByName(singles.where("is_analysis_eligible").select("product_id", "set_id"))
    rows = snapshots.where("has_market_price and is_set_cohort_eligible and days_since_set_release >= 0")
    rows = rows.join(bounded_broadcast(compared, MAX_BROADCAST_PRODUCTS), "product_id")
    is_sealed = F.col("is_sealed_product")
    cells = rows.groupBy("set_id", age_bucket("days_since_set_release", with_tail=True).alias("age_bucket")).agg(
        F.count_if(is_sealed).alias("n_sealed_rows"),
        F.count_if(~is_sealed).alias("n_single_rows"),
        median_of_cents(F.when(is_sealed, F.col("market_price"))).alias("sealed_median"),
        median_of_cents(F.when(~is_sealed, F.col("market_price"))).alias("single_median"),
    )
    both = cells.where("n_sealed_rows > 0 and n_single_rows > 0")
    return both.withColumn("premium_ratio", F.try_divide("sealed_median", "single_median"))


def card_premium_ratios(metrics: DataFrame, top: str = "Reverse Holofoil", base: str = "Normal") -> DataFrame:
    """Per card, the median of same-day ``top`` / ``base`` market price ratios.

    Days pair only where both printings have a metric row and the base price
    is above zero. Output: ``rarity_tier``, ``set_id``, ``product_id``, ``card_ratio``.
    """
    pairs = (
        metrics.where(F.col("printing_type").isin(top, base))
        .groupBy("rarity_tier", "set_id", "product_id", "price_date")
        .agg(
            F.max(F.when(F.col("printing_type") == top, F.col("market_price"))).alias("top_price"),
            F.max(F.when(F.col("printing_type") == base, F.col("market_price"))).alias("base_price"),
        )
        .where(F.col("top_price").isNotNull() & (F.col("base_price") > 0))
    )
    return pairs.groupBy("rarity_tier", "set_id", "product_id").agg(
        F.median(F.col("top_price").cast("double") / F.col("base_price").cast("double")).alias("card_ratio")
    )


def printing_premium(metrics: DataFrame, min_cards: int = 3) -> DataFrame:
    """Per rarity tier: cards with both printings and their median premium ratio.

    Tiers with fewer than ``min_cards`` paired cards are suppressed.
    """
    return (
        card_premium_ratios(metrics)
        .groupBy("rarity_tier")
        .agg(F.count(F.lit(1)).alias("n_cards"), F.median("card_ratio").alias("median_ratio"))
        .where(F.col("n_cards") >= min_cards)
    )


def premium_by_set(metrics: DataFrame, min_cards: int = 3) -> DataFrame:
    """The Reverse Holofoil over Normal premium per set, for sets with enough paired cards."""
    return (
        card_premium_ratios(metrics)
        .groupBy("set_id")
        .agg(F.count(F.lit(1)).alias("n_cards"), F.median("card_ratio").alias("median_ratio"))
        .where(F.col("n_cards") >= min_cards)
    )


def price_coverage_by_tier(fact: DataFrame) -> DataFrame:
    """Share of fact rows carrying a market price, per rarity tier."""
    return (
        fact.groupBy("rarity_tier")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("has_market_price")).alias("n_priced"))
        .withColumn("coverage_pct", F.lit(100.0) * F.col("n_priced") / F.col("n_rows"))
    )


def extreme_move_rates(metrics: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Rate of extreme daily moves per prior-price band."""
    return (
        metrics.where(F.col("pct_change_1d").isNotNull())
        .withColumn("price_band", price_band("prev_day_price"))
        .groupBy("price_band")
        .agg(
            F.count(F.lit(1)).alias("n_changes"),
            F.count_if(F.abs("pct_change_1d") > threshold).alias("n_extreme"),
        )
        .withColumn("rate_per_100k", F.lit(100000.0) * F.col("n_extreme") / F.col("n_changes"))
    )


def _out_of_bounds(change: str, base: str, low: float, high: float, material_floor: float = 1.0) -> Column:
    """Whether a material change lies outside the inclusive bounds ``[low, high]``."""
    return (F.col(base) >= material_floor) & ~F.col(change).between(low, high)


def daily_move_out_of_bounds() -> Column:
    return _out_of_bounds("pct_change_1d", "prev_day_price", -99.0, 1000.0)


def weekly_move_out_of_bounds() -> Column:
    return _out_of_bounds("pct_change_7d", "prev_week_price", -99.0, 2000.0)


def daily_move_bound_violations(metrics: DataFrame) -> DataFrame:
    """Material daily percent changes outside -99 to 1000 (warn)."""
    return metrics.where(daily_move_out_of_bounds()).select(
        "card_printing_key", "price_date", "prev_day_price", "market_price", "pct_change_1d"
    )


def weekly_move_bound_violations(metrics: DataFrame) -> DataFrame:
    """Material weekly percent changes outside -99 to 2000 (warn)."""
    return metrics.where(weekly_move_out_of_bounds()).select(
        "card_printing_key", "price_date", "prev_week_price", "market_price", "pct_change_7d"
    )


def outliers_by_direction(violations: DataFrame) -> DataFrame:
    """Out-of-bounds daily moves split into rises and falls, with mean prior price."""
    return (
        violations.withColumn(
            "direction",
            F.when(F.col("pct_change_1d") > 1000, "up").when(F.col("pct_change_1d") < -99, "down"),
        )
        .where(F.col("direction").isNotNull())
        .groupBy("direction")
        .agg(F.count(F.lit(1)).alias("n_moves"), _mean("prev_day_price").alias("mean_prev_price"))
    )


def outliers_by_date(violations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dates with the most violations, ties broken by the earlier date."""
    per_day = violations.groupBy("price_date").agg(F.count(F.lit(1)).alias("n_violations"))
    top = per_day.orderBy(F.desc("n_violations"), F.asc("price_date")).limit(k)
    w = Window.orderBy(F.desc("n_violations"), F.asc("price_date"))
    return top.select(F.row_number().over(w).alias("rank"), "price_date", "n_violations")


def daily_price_profile(fact: DataFrame, approximate: bool = False) -> DataFrame:
    """Per day of the fact: rows, priced rows, mean and median market price.

    With ``approximate`` the median is a quantile-sketch value and a distinct
    printing count from an HLL sketch is added.
    """
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count("market_price").alias("n_priced"),
        _mean("market_price").alias("mean_market_price"),
    ]
    if approximate:
        aggs += [
            approx_median_of_cents("market_price").alias("median_market_price"),
            approx_distinct("card_printing_key").alias("n_printings"),
        ]
    else:
        aggs.append(median_of_cents("market_price").alias("median_market_price"))
    return fact.groupBy("price_date").agg(*aggs)


def continuity_breakdown(metrics: DataFrame, fact: DataFrame) -> DataFrame:
    """Classify metric rows as first, consecutive, feed-seam gap or true series gap.

    A series gap from date ``p`` to ``d`` is a feed seam when some feed-wide
    gap ends in ``(p, d]``. With ``C(x)`` the number of feed gaps ending on or
    before fact date ``x``, that is ``C(d) > C(p)``: two equi-joins with a
    one-row-per-day calendar replace a range join. The calendar is written once
    below the checkpoint root, so that its readers do not scan the fact again.
    """
    days = fact.select("price_date").distinct()
    w = Window.orderBy("price_date")
    calendar = (
        days.withColumn("_gap_end", (F.datediff("price_date", F.lag("price_date").over(w)) > 1).cast("int"))
        .withColumn("gaps_so_far", F.sum(F.coalesce("_gap_end", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .select("price_date", "gaps_so_far")
    )
    calendar = bounded_broadcast(materialize(calendar, fact.sparkSession, "calendar"), CALENDAR_ROWS)
    now = calendar.withColumnRenamed("gaps_so_far", "_gaps_now")
    before = calendar.select(F.col("price_date").alias("_prev_date"), F.col("gaps_so_far").alias("_gaps_before"))
    rows = metrics.select(
        "price_date",
        "observation_number",
        "days_since_prev_observation",
        F.date_sub("price_date", F.coalesce(F.col("days_since_prev_observation"), F.lit(0)).cast("int")).alias("_prev_date"),
    )
    classified = rows.join(now, "price_date", "left").join(before, "_prev_date", "left").select(
        F.when(F.col("observation_number") == 1, "first")
        .when(F.col("days_since_prev_observation") == 1, "consecutive")
        .when(F.col("_gaps_now") > F.col("_gaps_before"), "feed_seam")
        .otherwise("true_gap")
        .alias("continuity")
    )
    return classified.groupBy("continuity").agg(F.count(F.lit(1)).alias("n_rows"))


def feed_date_gaps(fact: DataFrame) -> DataFrame:
    """Feed-wide calendar gaps in the fact: days on which no printing was recorded."""
    return calendar_gaps(fact)


def monthly_completeness(fact: DataFrame) -> DataFrame:
    """Days present per calendar month of the fact against days in the month."""
    days = fact.select("price_date").distinct().withColumn("month", F.trunc("price_date", "month"))
    return (
        days.groupBy("month")
        .agg(F.count(F.lit(1)).alias("days_present"))
        .withColumn("days_in_month", F.dayofmonth(F.last_day("month")))
        .withColumn("completeness_pct", F.lit(100.0) * F.col("days_present") / F.col("days_in_month"))
    )


def printing_type_counts(printings: DataFrame, staged_prices: DataFrame) -> DataFrame:
    """Printings and price rows per printing type.

    Price rows are counted per printing first (map-side), then attached to
    the printing-level frame, instead of joining every price row.
    """
    per_printing = staged_prices.groupBy("card_printing_key").agg(F.count(F.lit(1)).alias("_n"))
    return (
        printings.select("card_printing_key", "printing_type")
        .join(per_printing, "card_printing_key", "left")
        .groupBy("printing_type")
        .agg(
            F.count(F.lit(1)).alias("n_printings"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_price_rows"),
        )
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each value of ``col`` (null is one value), most frequent first."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows")).orderBy(F.desc("n_rows"), F.asc_nulls_first(col))


def rarity_counts(dimension: DataFrame) -> DataFrame:
    """Printings per distinct rarity text among single cards, with its tier."""
    return dimension.groupBy("rarity", "rarity_tier").agg(F.count(F.lit(1)).alias("n_printings"))


def unmapped_rarities(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """Rarity texts of single cards that match no tier, with printings and fact rows."""
    per_printing = fact.groupBy("card_printing_key").agg(F.count(F.lit(1)).alias("_n"))
    return (
        dimension.where(F.col("rarity_tier") == "unmapped")
        .select("card_printing_key", "rarity")
        .join(per_printing, "card_printing_key", "left")
        .groupBy("rarity")
        .agg(
            F.count(F.lit(1)).alias("n_printings"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_price_rows"),
        )
    )


def exclusion_rates(fact: DataFrame, metrics: DataFrame) -> DataFrame:
    """Share of presale fact rows, and of metric rows lacking a daily or weekly change.

    Both tables feed one aggregation through a tagged union.
    """
    tagged = fact.select(
        F.lit(True).alias("_is_fact"),
        F.col("is_presale").alias("_presale"),
        F.lit(None).cast("boolean").alias("_no_1d"),
        F.lit(None).cast("boolean").alias("_no_7d"),
    ).unionByName(
        metrics.select(
            F.lit(False).alias("_is_fact"),
            F.lit(None).cast("boolean").alias("_presale"),
            F.col("pct_change_1d").isNull().alias("_no_1d"),
            F.col("pct_change_7d").isNull().alias("_no_7d"),
        )
    )
    n_fact = F.count_if(F.col("_is_fact"))
    n_metrics = F.count_if(~F.col("_is_fact"))
    return tagged.agg(
        F.try_divide(F.lit(100.0) * F.count_if(F.col("_presale")), n_fact).alias("presale_pct"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("_no_1d")), n_metrics).alias("null_change_1d_pct"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("_no_7d")), n_metrics).alias("null_change_7d_pct"),
    )


def distance_from_all_time_high(metrics: DataFrame) -> DataFrame:
    """Per printing: latest price, all-time high and its first date, and the distance below it."""
    per = metrics.groupBy("card_printing_key").agg(
        F.max("price_date").alias("latest_date"),
        F.max_by("market_price", "price_date").alias("latest_price"),
        F.max("market_price").alias("high_price"),
        F.min_by("price_date", F.struct(-F.col("market_price"), F.col("price_date"))).alias("high_date"),
    )
    return per.withColumn("pct_below_high", pct_change("latest_price", "high_price"))


def eligible_release_range(printings: DataFrame) -> DataFrame:
    """Earliest and latest release date among cohort-eligible sets."""
    sets = (
        printings.where(F.col("set_id").isNotNull() & F.col("is_set_cohort_eligible"))
        .select("set_id", "set_release_date")
        .distinct()
    )
    return sets.agg(
        F.count_distinct("set_id").alias("n_sets"),
        F.min("set_release_date").alias("earliest_release"),
        F.max("set_release_date").alias("latest_release"),
        F.count_distinct(F.when(F.col("set_release_date").isNull(), F.col("set_id"))).alias("n_sets_without_date"),
    )


def top_daily_movers(metrics: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` printings with the largest material daily rises.

    The per-day window keeps only ``k`` rows per day in its buffer
    (Spark plans a window group limit before the full sort).
    """
    w = Window.partitionBy("price_date").orderBy(F.desc("pct_change_1d"), F.asc("card_printing_key"))
    return (
        metrics.where(F.col("is_move_material") & F.col("pct_change_1d").isNotNull())
        .select("price_date", "card_printing_key", "prev_day_price", "market_price", "pct_change_1d")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("price_date", "rank", "card_printing_key", "prev_day_price", "market_price", "pct_change_1d")
    )


def series_gap_profile(fact: DataFrame) -> DataFrame:
    """Per printing in the fact: coverage, span and gaps of its daily series."""
    w = Window.partitionBy("card_printing_key").orderBy("price_date")
    steps = fact.select(
        "card_printing_key",
        "price_date",
        "has_market_price",
        F.datediff("price_date", F.lag("price_date").over(w)).cast("long").alias("_step"),
    )
    return steps.groupBy("card_printing_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("has_market_price")).alias("n_priced"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        (F.datediff(F.max("price_date"), F.min("price_date")) + 1).cast("long").alias("span_days"),
        F.count_if(F.col("_step") > 1).alias("n_gaps"),
        F.max("_step").alias("longest_gap_days"),
    )


def tier_daily_median_series(metrics: DataFrame) -> DataFrame:
    """Daily median market price per rarity tier over the metric population."""
    return metrics.groupBy("rarity_tier", "price_date").agg(
        F.count(F.lit(1)).alias("n_rows"), median_of_cents("market_price").alias("median_price")
    )
