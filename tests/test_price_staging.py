"""Removing identical raw price rows."""

from builders import price_row, raw_tables

from tidemark.plans.staging import distinct_price_rows


def test_identical_rows_count_once_however_often_they_come(spark):
    rows = [
        *[price_row(1, "Normal", 1, 2.0)] * 40,
        price_row(1, "Normal", 1, 3.0),
        *[price_row(1, "Holofoil", 1, 2.0)] * 2,
        *[price_row(2, "Normal", 2, None)] * 3,
        *[price_row(2, "Normal", 2, 0.0), price_row(2, "Normal", 2, -0.0)],
        *[price_row(2, "Normal", 3, float("nan"))] * 2,
    ]
    prices = raw_tables(spark, rows).prices
    series = lambda found: sorted((r["productId"], r["subTypeName"], r["price_date"], str(r["marketPrice"]).lstrip("-")) for r in found.collect())
    expected = series(prices.dropDuplicates())
    assert len(expected) == 6
    # With and without combining the copies of a crowded product first.
    assert series(distinct_price_rows(prices)) == expected
    assert series(distinct_price_rows(prices, max_product_rows=10)) == expected
