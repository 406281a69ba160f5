"""Studies of single cards: what a whole set costs, how prices swing, and what follows an implausible move."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import cents
from tidemark.plans.analyses import daily_move_out_of_bounds
from tidemark.session import bounded_broadcast, materialize
from tidemark.sources.landing import MAX_CALENDAR_DAYS


def _card_costs(prices: DataFrame) -> DataFrame:
    """Cost of a card on each day that one of its printings has a price: the least of their latest prices.

    ``prices`` has one row for each printing and day. The latest price of every printing
    is carried along in one window over the card's days, in a column for each printing.
    """
    card = Window.partitionBy("set_id", "product_id")
    numbered = prices.withColumn("printing", F.dense_rank().over(card.orderBy("card_printing_key")))
    most = prices.groupBy("set_id", "product_id").agg(F.count_distinct("card_printing_key").alias("n"))
    most = most.agg(F.max("n")).first()[0] or 1
    so_far = card.orderBy("price_date")  # rows of the same day see each other
    latest = [F.last(F.when(F.col("printing") == k, F.col("price")), ignorenulls=True).over(so_far) for k in range(1, most + 1)]
    costs = numbered.select("set_id", "product_id", "price_date", F.array_min(F.array(*latest)).alias("cost"))
    return costs.groupBy("set_id", "product_id", "price_date").agg(F.first("cost").alias("cost"))


def set_completion_cost(metrics: DataFrame, dimension: DataFrame) -> DataFrame:
    """What one copy of every analysed card of a set costs, for each day from the set's first price on.

    A card costs what its cheapest printing last cost, however long ago. Cards are summed
    up by how much their cost changes, so a card has work only on days with a new price,
    and the sums then run along the calendar. Cards without any price yet add nothing.
    ``metrics`` rows carry ``set_id`` and ``product_id``.
    """
    spark = metrics.sparkSession
    prices = metrics.groupBy("set_id", "product_id", "card_printing_key", "price_date").agg(F.min("market_price").alias("price"))
    prices = materialize(prices, spark, "card-prices")
    days = prices.select("price_date").distinct()
    newest = days.agg(F.max("price_date")).first()[0]

    before = F.lag("cost").over(Window.partitionBy("set_id", "product_id").orderBy("price_date"))
    changes = _card_costs(prices.where("set_id is not null")).select(
        "set_id", "price_date", (F.col("cost") - F.coalesce(before, F.lit(0))).alias("change"), before.isNull().alias("is_new")
    )
    changes = changes.groupBy("set_id", "price_date").agg(F.sum("change").alias("change"), F.count_if("is_new").alias("n_new"))
    changes = materialize(changes, spark, "set-changes")

    calendar = changes.groupBy("set_id").agg(F.min("price_date").alias("first"))
    calendar = calendar.select("set_id", F.explode(F.sequence("first", F.lit(newest).cast("date"))).alias("price_date"))
    calendar = calendar.join(bounded_broadcast(days, MAX_CALENDAR_DAYS), "price_date", "left_semi")
    cards = dimension.where("is_analysis_eligible and set_id is not null")
    cards = cards.groupBy("set_id").agg(F.count_distinct("product_id").alias("n_cards"))
    so_far = Window.partitionBy("set_id").orderBy("price_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(changes, ["set_id", "price_date"], "left").join(cards, "set_id").select(
        "set_id",
        "price_date",
        "n_cards",
        F.sum("n_new").over(so_far).alias("n_priced"),
        F.sum("change").over(so_far).cast("decimal(22,2)").alias("total_cost"),
    )


def outlier_aftermath(metrics: DataFrame, observations: int = 7) -> DataFrame:
    """For each implausible daily move, how much of it the printing's next prices kept.

    ``retained_share`` is 1 where the median of up to ``observations`` next prices stays at
    the new level, and 0 where it is back at the old one. It is null without a next price.
    """
    # The order of the metrics themselves, so that their sort serves this window too.
    following = Window.partitionBy("card_printing_key").orderBy("price_date", "market_price").rowsBetween(1, observations)
    after = F.array_sort(F.collect_list(cents("market_price")).over(following))
    moves = metrics.withColumn("after", after).where(daily_move_out_of_bounds())
    n = F.size("after")
    middle = [F.get("after", F.floor((n - k) / 2).cast("int")) for k in (1, 0)]
    moves = moves.withColumn("median_after", F.when(n > 0, (middle[0] + middle[1]) / 200.0))
    old, new = F.col("prev_day_price").cast("double"), F.col("market_price").cast("double")
    return moves.select(
        "card_printing_key",
        "price_date",
        "prev_day_price",
        "market_price",
        n.cast("long").alias("n_after"),
        "median_after",
        F.try_divide(F.col("median_after") - old, new - old).alias("retained_share"),
    )


def printing_volatility(metrics: DataFrame) -> DataFrame:
    """Standard deviation of each printing's daily changes in percent, next to its tier's median.

    Only changes between consecutive days count. The ``material`` columns leave out moves
    from prices too low to mean much. ``metrics`` rows carry ``rarity_tier``.
    """
    material = F.when(F.col("is_move_material"), F.col("pct_change_1d"))
    printings = metrics.groupBy("card_printing_key").agg(
        F.first("rarity_tier").alias("rarity_tier"),
        F.count("pct_change_1d").alias("n_changes"),
        F.stddev_samp("pct_change_1d").alias("volatility"),
        F.count(material).alias("n_material_changes"),
        F.stddev_samp(material).alias("material_volatility"),
    )
    printings = materialize(printings, metrics.sparkSession, "volatility")
    tiers = printings.groupBy("rarity_tier").agg(F.median("volatility").alias("tier_volatility"))
    return printings.join(bounded_broadcast(tiers), "rarity_tier").select(*printings.columns, "tier_volatility")


def catalog_match_keys(products: DataFrame, sets: DataFrame) -> DataFrame:
    """Per set, how many cards the set's code and the collector number identify in the whole catalog.

    Takes staged products and sets. The number ends before its first slash. A card whose
    key is shared or incomplete cannot be matched with another catalog by it.
    """
    codes = sets.select(F.col("set_id").alias("group_id"), F.lower(F.trim("set_abbreviation")).alias("code"))
    number = F.lower(F.trim(F.substring_index("card_number", "/", 1)))
    cards = products.where(~F.col("is_sealed_product")).select("group_id", number.alias("number"))
    cards = cards.join(bounded_broadcast(codes), "group_id", "left")
    has_key = (F.length("code") > 0) & (F.length("number") > 0)
    key = F.when(has_key, F.struct("code", "number")).alias("key")
    # Counted per set first, so that cards without a key are one row of each set.
    keyed = cards.groupBy(F.col("group_id").alias("set_id"), key).agg(F.count("*").alias("n"))
    everywhere = F.sum("n").over(Window.partitionBy("key"))
    counted = keyed.withColumn("holders", F.when(F.col("key").isNotNull(), everywhere))

    def cards_where(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias("n")

    per_set = counted.groupBy("set_id").agg(
        F.sum("n").alias("n_cards"),
        cards_where(F.col("holders") == 1).alias("n_unique"),
        cards_where(F.col("holders") > 1).alias("n_shared"),
        cards_where(F.col("holders").isNull()).alias("n_missing"),
    )
    return per_set.withColumn("unmatched_pct", 100.0 * (F.col("n_shared") + F.col("n_missing")) / F.col("n_cards"))
