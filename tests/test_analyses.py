"""The analyses on a few hand-made rows, with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from builders import day, price_row, product_row, raw_tables
from tidemark.plans import analyses, quality
from tidemark.plans.warehouse import Warehouse
from tidemark.testing import assert_same_rows


def table(spark, columns, *rows):
    """A frame with the given columns; a column of type ``money`` takes plain numbers."""
    df = spark.createDataFrame(list(rows), columns.replace(" money", " double"))
    money = [c.split()[0] for c in columns.split(", ") if c.endswith(" money")]
    return df.withColumns({c: F.col(c).cast("decimal(12,2)") for c in money})


def check(df, *expected):
    assert_same_rows([tuple(r) for r in df.collect()], list(expected))


def test_release_decay_index(spark):
    rows = table(
        spark,
        "rarity_tier string, is_set_cohort_eligible boolean, days_since_set_release long, market_price money",
        ("base", True, 0, 1.0),
        ("base", True, 29, 3.0),
        ("base", True, 30, 4.0),
        ("base", True, 364, 1.0),
        ("base", True, 365, 99.0),
        ("base", True, -1, 99.0),
        ("base", True, None, 99.0),
        ("base", False, 5, 99.0),
        ("chase", True, 89, 5.0),
    )
    check(
        analyses.release_decay_index(rows),
        ("base", "0-29", 2, 2.0, 100.0, -50.0),
        ("base", "30-89", 1, 4.0, 200.0, -50.0),
        ("base", "180-364", 1, 1.0, 50.0, -50.0),
        ("chase", "30-89", 1, 5.0, None, None),
    )


def test_cohort_decay_needs_all_buckets(spark):
    rows = table(
        spark,
        "card_printing_key string, rarity_tier string, is_set_cohort_eligible boolean, "
        "days_since_set_release long, market_price money",
        *[("a", "base", True, age, price) for age, price in ((1, 2.0), (30, 4.0), (90, 6.0), (180, 1.0))],
        *[("b", "base", True, age, 50.0) for age in (1, 30, 90, 365)],
    )
    check(
        analyses.cohort_release_decay(rows),
        ("base", "0-29", 1, 1, 2.0, 100.0),
        ("base", "30-89", 1, 1, 4.0, 200.0),
        ("base", "90-179", 1, 1, 6.0, 300.0),
        ("base", "180-364", 1, 1, 1.0, 50.0),
    )


def test_bucket_population_keeps_the_tail(spark):
    rows = table(
        spark,
        "card_printing_key string, rarity_tier string, is_set_cohort_eligible boolean, days_since_set_release long",
        ("a", "base", True, 0),
        ("a", "base", True, 10),
        ("b", "base", True, 29),
        ("a", "base", True, 365),
        ("a", "base", True, -1),
        ("c", "base", False, 3),
    )
    check(analyses.bucket_population(rows), ("base", "0-29", 2, 3), ("base", "365+", 1, 1))


def test_sealed_against_single(spark):
    rows = table(
        spark,
        "is_sealed_product boolean, has_market_price boolean, is_set_cohort_eligible boolean, "
        "days_since_set_release long, market_price money",
        (True, True, True, 3, 10.0),
        (True, True, True, 40, 15.0),
        (False, True, True, 3, 1.0),
        (False, True, True, 4, 2.0),
        (False, False, True, 5, None),
        (False, True, False, 5, 80.0),
    )
    check(
        analyses.sealed_vs_single_decay(rows),
        ("sealed", "0-29", 1, 10.0, 100.0),
        ("sealed", "30-89", 1, 15.0, 150.0),
        ("single", "0-29", 2, 1.5, 100.0),
    )


def test_premium_is_the_median_of_card_medians(spark):
    def card(tier, group, product, *days):
        for n, (top, base) in enumerate(days, 1):
            yield (tier, group, product, day(n), "Reverse Holofoil", top)
            yield (tier, group, product, day(n), "Normal", base)

    rows = table(
        spark,
        "rarity_tier string, set_id long, product_id long, price_date date, printing_type string, market_price money",
        *card("base", 1, 1, (2.0, 1.0), (4.0, 1.0)),  # 3
        *card("base", 1, 2, (2.0, 1.0)),
        *card("base", 1, 3, (5.0, 1.0)),
        *card("base", 1, 4, (5.0, 0.0)),  # no ratio to a price of zero
        *card("rare", 2, 5, (9.0, 1.0)),
        *card("rare", 2, 6, (9.0, 1.0)),  # two cards are too few
        ("base", 1, 7, day(1), "Reverse Holofoil", 70.0),
        ("base", 1, 7, day(2), "Normal", 1.0),  # never on the same day
    )
    check(analyses.printing_premium(rows), ("base", 3, 3.0))
    check(analyses.premium_by_set(rows), (1, 3, 3.0))


def test_price_coverage(spark):
    rows = table(spark, "rarity_tier string, has_market_price boolean", ("base", True), ("base", False), ("rare", True))
    check(analyses.price_coverage_by_tier(rows), ("base", 2, 1, 50.0), ("rare", 1, 1, 100.0))


def test_extreme_moves_by_band_edges(spark):
    rows = table(
        spark,
        "prev_day_price money, pct_change_1d double",
        (0.49, 1000.0),
        (0.50, 1000.1),
        (1.00, 0.0),
        (4.99, -50.0),
        (5.00, 2000.0),
        (5.00, None),
    )
    check(
        analyses.extreme_move_rates(rows),
        ("under_0.50", 1, 0, 0.0),
        ("0.50_to_1", 1, 1, 100000.0),
        ("1_to_5", 2, 0, 0.0),
        ("5_and_above", 1, 1, 100000.0),
    )


def moves(spark):
    return table(
        spark,
        "card_printing_key string, price_date date, prev_day_price money, prev_week_price money, market_price money, "
        "pct_change_1d double, pct_change_7d double",
        ("a", day(1), 1.0, 1.0, 11.0, 1000.0, 2000.0),  # the bounds are allowed
        ("b", day(1), 1.0, 1.0, 0.01, -99.0, -99.0),
        ("c", day(1), 1.0, 1.0, 12.0, 1000.5, 2000.5),
        ("d", day(2), 3.0, 0.5, 12.0, 1500.0, 9000.0),  # the weekly base is below a dollar
        ("e", day(2), 2.0, None, 0.01, -99.5, None),
        ("f", day(3), 0.99, 1.0, 90.0, 9000.0, -99.5),
        ("g", day(3), 2.0, 2.0, 30.0, 1400.0, None),
    )


def test_move_bounds(spark):
    daily = analyses.daily_move_bound_violations(moves(spark))
    weekly = analyses.weekly_move_bound_violations(moves(spark))
    assert {r[0] for r in daily.collect()} == {"c", "d", "e", "g"}
    assert {r[0] for r in weekly.collect()} == {"c", "f"}
    check(analyses.outliers_by_direction(daily), ("up", 3, 2.0), ("down", 1, 2.0))
    check(analyses.outliers_by_date(daily, k=2), (1, day(2), 2), (2, day(1), 1))


def test_daily_profile_and_tier_medians(spark):
    prices = [1.0, 2.0, 4.0, 9.0, None]
    rows = table(
        spark,
        "rarity_tier string, price_date date, market_price money",
        *[("base", day(1), p) for p in prices],
        ("base", day(2), None),
    )
    check(analyses.daily_price_profile(rows), (day(1), 5, 4, 4.0, 3.0), (day(2), 1, 0, None, None))
    priced = rows.where(F.col("market_price").isNotNull())
    by_name = analyses.tier_daily_median_series(priced).select("rarity_tier", "price_date", "n_rows", "median_price")
    check(by_name, ("base", day(1), 4, 3.0))


def test_continuity_tells_feed_seams_from_series_gaps(spark):
    fact = table(spark, "price_date date", *[(day(n),) for n in (1, 2, 2, 6, 7, 8)])
    rows = table(
        spark,
        "price_date date, observation_number long, days_since_prev_observation long",
        (day(1), 1, None),
        (day(2), 2, 1),
        (day(6), 3, 4),
        (day(8), 4, 2),
    )
    check(analyses.continuity_breakdown(rows, fact), ("first", 1), ("consecutive", 1), ("feed_seam", 1), ("true_gap", 1))


def test_monthly_completeness(spark):
    days = [dt.date(2024, 2, 29), dt.date(2024, 6, 1), dt.date(2024, 6, 1), dt.date(2024, 6, 30), dt.date(2024, 6, 2)]
    check(
        analyses.monthly_completeness(table(spark, "price_date date", *[(d,) for d in days])),
        (dt.date(2024, 2, 1), 1, 29, 100 / 29),
        (dt.date(2024, 6, 1), 3, 30, 10.0),
    )


def test_exclusion_rates(spark):
    fact = table(spark, "is_presale boolean", (True,), (False,), (False,), (False,))
    metrics = table(spark, "pct_change_1d double, pct_change_7d double", (1.0, None), (None, None))
    check(analyses.exclusion_rates(fact, metrics), (25.0, 50.0, 100.0))


def test_eligible_release_range(spark):
    rows = table(
        spark,
        "set_id long, is_set_cohort_eligible boolean, set_release_date date",
        (1, True, day(5)),
        (1, True, day(5)),
        (2, True, day(7)),
        (3, True, None),
        (4, False, day(1)),
        (None, True, day(2)),
    )
    check(analyses.eligible_release_range(rows), (3, day(5), day(7), 1))


def test_distance_from_the_first_high(spark):
    rows = table(
        spark,
        "card_printing_key string, price_date date, market_price money",
        ("a", day(1), 2.0),
        ("a", day(2), 4.0),
        ("a", day(3), 4.0),
        ("a", day(4), 1.0),
    )
    check(analyses.distance_from_all_time_high(rows), ("a", day(4), 1.0, 4.0, day(2), -75.0))


def test_top_movers_break_ties_by_printing(spark):
    rows = table(
        spark,
        "price_date date, card_printing_key string, is_move_material boolean, prev_day_price money, "
        "market_price money, pct_change_1d double",
        (day(1), "b", True, 2.0, 3.0, 50.0),
        (day(1), "a", True, 2.0, 3.0, 50.0),
        (day(1), "c", True, 1.0, 1.6, 60.0),
        (day(1), "d", False, 0.5, 5.0, 900.0),
        (day(2), "a", True, 3.0, None, None),
    )
    check(
        analyses.top_daily_movers(rows, k=2),
        (day(1), 1, "c", 1.0, 1.6, 60.0),
        (day(1), 2, "a", 2.0, 3.0, 50.0),
    )


def test_series_gaps(spark):
    rows = table(
        spark,
        "card_printing_key string, price_date date, has_market_price boolean",
        ("a", day(1), True),
        ("a", day(2), False),
        ("a", day(6), True),
        ("b", day(3), True),
    )
    check(
        analyses.series_gap_profile(rows),
        ("a", 3, 2, day(1), day(6), 6, 1, 4),
        ("b", 1, 1, day(3), day(3), 1, 0, None),
    )


def test_snapshots_keep_sealed_goods_and_presale_days(spark):
    prices = [
        price_row(1, "Normal", 1, 1.0),
        price_row(2, "Normal", 1, None),
        price_row(9, "Normal", 1, 1.0),  # not in the catalog
        price_row(3, "Normal", 1, 1.0),  # its set is missing
    ]
    products = [product_row(1), product_row(2, attrs=None), product_row(3, group=77)]
    overrides = [(1, day(3), False, None, None, None)] * 2
    snapshots = Warehouse(raw_tables(spark, prices, products, overrides=overrides)).snapshots
    check(
        snapshots.select(
            "product_id", "is_sealed_product", "is_set_cohort_eligible", "days_since_set_release", "has_market_price"
        ),
        (1, False, False, -2, True),
        (2, True, False, -2, False),
        (3, False, True, None, True),
    )


def test_release_date_audit(spark):
    pulled, other = "2025-04-30T00:00:00", "2024-05-01T00:00:00"
    sets = [(n, f"Set {n}", None, False, at, other, 71) for n, at in ((1, pulled), (2, pulled), (3, other), (4, None))]
    overrides = [(1, day(3), False, None, None, None), (3, day(3), True, None, None, None)]
    wh = Warehouse(raw_tables(spark, [price_row(1, "Normal", 1, 1.0)], sets=sets, overrides=overrides))
    check(
        quality.release_date_audit(wh, "2025-04-30"),
        (1, "Set 1", True, day(3), False),
        (2, "Set 2", False, None, None),
    )
