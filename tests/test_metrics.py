"""Hand-computed cases for the fact and the gap-aware movement metrics."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import day, price_row, product_row, raw_tables
from tidemark.plans.warehouse import Warehouse


def metrics_of(spark, series, **kw):
    """Metric rows of one Normal printing with the given (day number, price) series."""
    prices = [price_row(1, "Normal", n, p) for n, p in series]
    wh = Warehouse(raw_tables(spark, prices, **kw))
    return {r["price_date"]: r.asDict() for r in wh.metrics.collect()}, wh


def test_first_consecutive_and_gap(spark):
    m, _ = metrics_of(spark, [(1, 10.0), (2, 12.0), (4, 9.0)])
    first, second, third = m[day(1)], m[day(2)], m[day(4)]
    assert first["prev_day_price"] is None and first["pct_change_1d"] is None
    assert first["days_since_prev_observation"] is None
    assert first["moving_avg_7d"] == 10.0 and first["moving_avg_30d"] == 10.0
    assert first["pct_below_running_peak"] == 0.0
    assert first["is_move_material"] is False and first["is_consecutive_day"] is False
    assert first["observation_number"] == 1
    assert second["pct_change_1d"] == 20.0 and second["moving_avg_7d"] == 11.0
    assert second["is_move_material"] is True and second["is_consecutive_day"] is True
    assert third["prev_day_price"] == Decimal("12.00") and third["pct_change_1d"] is None
    assert third["days_since_prev_observation"] == 2
    assert third["pct_below_running_peak"] == -25.0
    assert third["is_move_material"] is True


def test_null_price_is_a_gap(spark):
    m, wh = metrics_of(spark, [(1, 5.0), (2, None), (3, 6.0)])
    assert wh.fact.count() == 3
    assert sorted(m) == [day(1), day(3)]
    assert m[day(3)]["pct_change_1d"] is None


def test_zero_base(spark):
    m, _ = metrics_of(spark, [(1, 0.0), (2, 1.0)])
    assert m[day(1)]["pct_below_running_peak"] is None
    assert m[day(2)]["pct_change_1d"] is None


def test_full_and_broken_week(spark):
    m, _ = metrics_of(spark, [(n, float(n)) for n in range(1, 9)])
    assert m[day(8)]["pct_change_7d"] == 700.0
    assert m[day(8)]["moving_avg_7d"] == 5.0
    m, _ = metrics_of(spark, [(n, float(n)) for n in range(1, 10) if n != 4])
    assert m[day(9)]["pct_change_7d"] is None
    assert m[day(9)]["prev_week_price"] == Decimal("1.00")


def test_long_frame(spark):
    m, _ = metrics_of(spark, [(n, float(n)) for n in range(1, 32)])
    assert m[day(31)]["moving_avg_30d"] == 16.5
    assert m[day(31)]["observation_number"] == 31


def test_rounding_tie_and_materiality(spark):
    m, _ = metrics_of(spark, [(1, 1.28), (2, 1.29)])
    assert m[day(2)]["pct_change_1d"] == 0.7813
    m, _ = metrics_of(spark, [(1, 0.99), (2, 1.0), (3, 1.5)])
    assert m[day(2)]["is_move_material"] is False
    assert m[day(3)]["is_move_material"] is True


def test_drawdown_never_positive(spark):
    m, _ = metrics_of(spark, [(n, float((n * 37) % 11 + 1)) for n in range(1, 40)])
    assert all(r["pct_below_running_peak"] <= 0 for r in m.values())


def test_presale_flag(spark):
    # Set released on day 2: day 1 is presale, day 2 is not; an unknown set has no age.
    sets = [(1, "S", "S", False, f"{day(2)}T00:00:00", "2024-05-01T00:00:00", 71)]
    prices = [price_row(1, "Normal", 1, 2.0), price_row(1, "Normal", 2, 2.0), price_row(2, "Normal", 1, 2.0, group=9)]
    products = [product_row(1, group=1), product_row(2, group=9)]
    wh = Warehouse(raw_tables(spark, prices, products=products, sets=sets))
    rows = {(r["card_printing_key"][:6], r["price_date"]): r for r in wh.fact.collect()}
    flags = sorted(((r["days_since_set_release"], r["is_presale"]) for r in rows.values()), key=str)
    assert flags == sorted([(-1, True), (0, False), (None, False)], key=str)


def test_pivot_conflict_sealed_and_rarity_none(spark):
    products = [
        product_row(1, attrs=(("Number", "1"), ("HP", "90"), ("HP", "120"), ("Rarity", "Rare"))),
        product_row(2, attrs=None),
        product_row(3, attrs=(("Number", "3"),)),
        product_row(4, attrs=(("Number", "4"), ("Rarity", "None"))),
        product_row(5, attrs=(("Number", "5"), ("Rarity", "rare"), ("HP", " 70"))),
        product_row(6, attrs=(("Number", "6"), ("HP", "n/a"))),
    ]
    prices = [price_row(p, "Normal", 1, 1.0) for p in range(1, 7)]
    wh = Warehouse(raw_tables(spark, prices, products=products))
    staged = {r["product_id"]: r for r in wh.staged_products.collect()}
    assert staged[1]["hp"] == 90
    assert staged[2]["is_sealed_product"] is True
    assert staged[3]["is_sealed_product"] is False
    assert staged[5]["hp"] == 70 and staged[6]["hp"] is None
    dim = {r["product_id"]: r for r in wh.dimension.collect()}
    assert 2 not in dim
    assert dim[3]["rarity_tier"] == "unmapped" and dim[3]["is_analysis_eligible"] is False
    assert dim[4]["rarity_tier"] == "excluded"
    assert dim[5]["rarity_tier"] == "unmapped"
    assert dim[1]["rarity_tier"] == "rare"


def test_blank_override_keeps_published_date(spark):
    # Published after every price day and overridden with a blank date: every row is presale.
    sets = [(1, "S", "S", False, f"{day(30)}T00:00:00", "2024-05-01T00:00:00", 71)]
    overrides = [(1, None, False, "S", None, None)]
    prices = [price_row(1, "Normal", n, 2.0) for n in range(1, 4)]
    wh = Warehouse(raw_tables(spark, prices, sets=sets, overrides=overrides))
    assert {r["is_presale"] for r in wh.fact.collect()} == {True}
    assert wh.metrics.count() == 0
    assert wh.printings.first()["is_set_cohort_eligible"] is False
    cleared = Warehouse(raw_tables(spark, prices, sets=sets, overrides=overrides), blank_override_clears_date=True)
    assert cleared.printings.first()["set_release_date"] is None


def test_unknown_set_and_uncatalogued_override(spark):
    # The product's set is missing; an override for that set id must not apply.
    overrides = [(9, dt.date(2020, 1, 1), False, "missing", None, None)]
    prices = [price_row(1, "Normal", 1, 2.0)]
    wh = Warehouse(raw_tables(spark, prices, products=[product_row(1, group=9)], overrides=overrides))
    p = wh.printings.first()
    assert p["set_id"] is None and p["set_release_date"] is None
    assert p["is_set_cohort_eligible"] is True


def test_repeated_raw_rows_count_once(spark):
    row = price_row(1, "Normal", 1, 2.0)
    wh = Warehouse(raw_tables(spark, [row, row, price_row(None, "Normal", 1, 2.0), price_row(1, None, 1, 2.0)]))
    assert wh.staged_prices.count() == 1


def test_surrogate_key_is_md5_of_id_and_type(spark):
    import hashlib

    wh = Warehouse(raw_tables(spark, [price_row(281006, "Reverse Holofoil", 1, 2.0)], products=[product_row(281006)]))
    assert wh.staged_prices.first()["card_printing_key"] == hashlib.md5(b"281006-Reverse Holofoil").hexdigest()
