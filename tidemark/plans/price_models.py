"""What moves card prices: effects of tier, printing and age, and an index per tier."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import age_bucket, median_of_cents
from tidemark.session import materialize

# Each attribute of the price model and its level whose effect is fixed at zero.
REFERENCE_LEVELS = {"rarity_tier": "base", "printing_type": "Normal", "age_bucket": "0-29"}


def least_norm_effects(products: np.ndarray, targets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Of all solutions of ``products @ x = targets``, the one with the least sum of squares.

    ``products`` is symmetric and lacks full rank where levels cannot be told apart.
    Scaling by the levels' row ``counts`` keeps rare levels apart from missing directions.
    """
    scale = 1 / np.sqrt(counts)
    strength, directions = np.linalg.eigh(products * np.outer(scale, scale))
    known = strength > 1e-9
    directions = directions * scale[:, None]
    effects = directions[:, known] @ ((directions[:, known].T @ targets) / strength[known])
    free, _ = np.linalg.qr(directions[:, ~known])
    return effects - free @ (free.T @ effects)


def price_drivers(metrics: DataFrame) -> DataFrame:
    """How much each level of tier, printing type and release age multiplies a card's price.

    Least squares on log prices with an intercept for every set, from metric rows that carry
    ``rarity_tier``, ``printing_type`` and ``set_id``. The rows are summed up once, to one
    cell for each set and combination of levels. Taking each set's means out of the sums
    removes the intercepts, so only one number for each pair of levels reaches the driver,
    however many sets there are. Rows without a set share an intercept.
    """
    attributes = list(REFERENCE_LEVELS)
    rows = metrics.where("is_set_cohort_eligible and market_price > 0")
    rows = rows.withColumn("age_bucket", age_bucket("days_since_set_release", with_tail=True)).where("age_bucket is not null")
    log_price = F.log(F.col("market_price").cast("double"))
    cells = rows.groupBy("set_id", *attributes).agg(F.count("*").alias("n"), F.sum(log_price).alias("total"))
    cells = materialize(cells, metrics.sparkSession, "price-cells")  # both sums below need them
    levels = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("level")) for a in attributes])
    cells = cells.select("set_id", "n", "total", levels.alias("levels"))

    by_level = cells.select("set_id", F.explode("levels").alias("level"), "n", "total").groupBy("set_id", "level")
    by_level = by_level.agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    once = F.col("level.attribute") == attributes[0]  # every row has one level of each attribute
    of_set = F.struct("level", "n", "total")
    sets = by_level.groupBy("set_id").agg(
        F.collect_list(of_set).alias("members"),
        F.sum(F.when(once, F.col("n"))).alias("set_n"),
        F.sum(F.when(once, F.col("total"))).alias("set_total"),
    )
    one = sets.select("members", "set_n", "set_total", F.inline("members"))
    solved_for = one.groupBy("level").agg(
        F.sum("n").alias("n"), F.sum(F.col("total") - F.col("n") * F.col("set_total") / F.col("set_n")).alias("target")
    )
    expected = one.select(F.col("level").alias("a"), F.col("n").alias("a_n"), "set_n", F.explode("members").alias("m"))
    expected = expected.select("a", F.col("m.level").alias("b"), (-F.col("a_n") * F.col("m.n") / F.col("set_n")).alias("product"))
    together = cells.select("n", "levels", F.explode("levels").alias("a"))
    together = together.select("a", F.explode("levels").alias("b"), F.col("n").cast("double").alias("product"))
    products = together.unionByName(expected).groupBy("a", "b").agg(F.sum("product").alias("product"))

    found = sorted(solved_for.collect(), key=lambda r: tuple(r["level"]))  # one row for each level
    free = {tuple(r["level"]): r for r in found if REFERENCE_LEVELS[r["level"]["attribute"]] != r["level"]["level"]}
    place = {level: k for k, level in enumerate(free)}
    matrix = np.zeros((len(free), len(free)))
    for r in products.collect():  # one row for each pair of levels
        a, b = place.get(tuple(r["a"])), place.get(tuple(r["b"]))
        if a is not None and b is not None:
            matrix[a, b] = r["product"]
    counts = np.array([r["n"] for r in free.values()], float)
    effects = least_norm_effects(matrix, np.array([r["target"] for r in free.values()], float), counts) if free else []
    ratio = {level: float(np.exp(effect)) for level, effect in zip(free, effects)}
    result = [(*r["level"], r["n"], ratio.get(tuple(r["level"]), 1.0)) for r in found]
    return metrics.sparkSession.createDataFrame(result, "attribute string, level string, n_rows long, price_ratio double")


def tier_price_index(metrics: DataFrame) -> DataFrame:
    """A chained price index for each rarity tier and day, 100 on the tier's first day.

    Each printing is compared with its own last price, however old. The day's link is the
    geometric mean of these ratios, so printings that enter do not move the index. Rows
    are needed with ``rarity_tier``; several of one printing and day count by their median.
    """
    priced = metrics.where("market_price > 0")
    daily = priced.groupBy("card_printing_key", "price_date").agg(
        F.first("rarity_tier").alias("rarity_tier"), median_of_cents("market_price").alias("price")
    )
    before = F.lag("price").over(Window.partitionBy("card_printing_key").orderBy("price_date"))
    compared = daily.withColumn("change", F.log("price") - F.log(before))
    days = compared.groupBy("rarity_tier", "price_date").agg(
        F.count("*").alias("n_printings"), F.count("change").alias("n_compared"), F.coalesce(F.avg("change"), F.lit(0.0)).alias("log_link")
    )
    so_far = Window.partitionBy("rarity_tier").orderBy("price_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "rarity_tier",
        "price_date",
        "n_printings",
        "n_compared",
        F.exp("log_link").alias("link"),
        (100 * F.exp(F.sum("log_link").over(so_far))).alias("index_value"),
    )
