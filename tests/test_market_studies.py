"""Set costs, aftermath of outliers, volatility and match keys on small made-up tables."""

import random
import statistics
from dataclasses import replace
from decimal import Decimal

import pytest
from builders import day, price_row, product_row, raw_tables

from tidemark import schemas
from tidemark.plans import market_studies
from tidemark.plans.backfill import backfill
from tidemark.plans.warehouse import Warehouse

SETS = [(k, f"Set {k}", code, False, "2024-05-01T00:00:00", "2024-05-01T00:00:00", 71) for k, code in [(1, "S1"), (2, " s1 "), (3, None)]]


def test_set_cost_equals_a_walk_through_the_days(spark):
    rng, prices = random.Random(4), []
    products = [product_row(p, 1 + p % 3) for p in range(1, 9)] + [product_row(9, 77), product_row(10, 1)]
    for p in range(1, 10):
        for kind in rng.sample(["Normal", "Holofoil", "Unlimited"], rng.randint(1, 3)):
            for n in rng.sample(range(1, 25), 6):
                if n != 13:  # a day that the whole feed lacks
                    prices += [price_row(p, kind, n, rng.randrange(0, 900) / 100) for _ in range(rng.choice([1, 1, 2]))]
    prices.append(price_row(10, "Normal", 30, None))  # a card that never has a price
    wh = Warehouse(raw_tables(spark, prices, products, SETS))
    got = {(r[0], r[1]): tuple(r)[2:] for r in market_studies.set_completion_cost(wh.metrics_enriched, wh.dimension).collect()}

    latest, expected = {}, {}
    for n in sorted({(r[8] - day(1)).days + 1 for r in prices if r[6] is not None}):
        today = {}
        for r in prices:
            if r[8] == day(n) and r[6] is not None:
                today[r[0], r[2]] = min(r[6], today.get((r[0], r[2]), r[6]))
        latest |= today
        for s in (1, 2, 3):
            cards = {p[0] for p in products if p[5] == s}
            costs = [min(v for (p, _), v in latest.items() if p == c) for c in cards if any(p == c for p, _ in latest)]
            if costs:
                expected[s, day(n)] = (len(cards), len(costs), sum(Decimal(str(c)) for c in costs))
    assert got == expected


def test_set_cost_without_prices(spark):
    wh = Warehouse(raw_tables(spark, []))
    assert market_studies.set_completion_cost(wh.metrics_enriched, wh.dimension).count() == 0


def test_moves_that_last_and_moves_that_do_not(spark):
    series = {1: [2, 40, 2, 2, 3], 2: [2, 40, 40, 42], 3: [2, 40], 4: [500, 1, 500, *[1] * 9]}
    prices = [price_row(p, "Normal", n, float(v)) for p, values in series.items() for n, v in enumerate(values, 1)]
    wh = Warehouse(raw_tables(spark, prices, [product_row(p) for p in series]))
    found = market_studies.outlier_aftermath(wh.metrics).collect()
    got = sorted((float(r["market_price"]), r["n_after"], r["median_after"], r["retained_share"]) for r in found)
    assert got == [
        (1.0, 7, 1.0, 1.0),
        (1.0, 7, 1.0, 1.0),
        (40.0, 0, None, None),
        (40.0, 2, 41.0, pytest.approx(39 / 38)),
        (40.0, 3, 2.0, 0.0),
        (500.0, 7, 1.0, 0.0),
    ]


def test_volatility_of_consecutive_days(spark):
    series = {1: {1: 1.0, 2: 2.0, 3: 1.0, 5: 9.0, 6: 9.0}, 2: {1: 0.1, 2: 0.2, 3: 0.2}, 3: {1: 5.0, 2: 5.5}, 4: {1: 1.0, 9: 2.0}}
    prices = [price_row(p, "Normal", n, v) for p, days in series.items() for n, v in days.items()]
    wh = Warehouse(raw_tables(spark, prices, [product_row(p) for p in series]))
    got = sorted(tuple(r)[2:] for r in market_studies.printing_volatility(wh.metrics_enriched).collect() if r["n_changes"] > 1)
    first, second = statistics.stdev([100, -50, 0]), statistics.stdev([100, 0])
    middle = pytest.approx((first + second) / 2)
    assert got == [(2, pytest.approx(second), 0, None, middle), (3, pytest.approx(first), 3, pytest.approx(first), middle)]


def test_match_keys_across_sets(spark):
    numbers = {1: (1, "001/100"), 2: (2, " 001"), 3: (1, "1"), 4: (1, "/5"), 5: (3, "7"), 6: (88, "8"), 7: (1, "2a"), 8: (2, "2A/9"), 9: (1, None)}
    products = [product_row(p, s, (("Rarity", "Common"), *([("Number", n)] if n else []))) for p, (s, n) in numbers.items()]
    wh = Warehouse(raw_tables(spark, [], [*products, product_row(50, 2, None)], SETS))
    got = {tuple(r) for r in market_studies.catalog_match_keys(wh.staged_products, wh.staged_sets).collect()}
    assert got == {(1, 5, 1, 2, 2, 80.0), (2, 2, 0, 2, 0, 100.0), (3, 1, 0, 0, 1, 100.0), (88, 1, 0, 0, 1, 100.0)}


def document(n, price):
    body = f'{{"success": true, "results": [{{"productId": 1, "subTypeName": "Normal", "marketPrice": {price}}}]}}'
    return (f"{day(n)}/3/1/prices", body if price else "{cut", None)


def test_backfill_lands_missing_days_once(spark, scratch):
    raw = raw_tables(spark, [price_row(1, "Normal", n, 1.0) for n in (1, 2, 4, 8)])

    def run(*docs):
        with_docs = replace(raw, price_docs=spark.createDataFrame(docs, schemas.PRICE_DOCS))
        return sorted(tuple(r) for r in backfill(Warehouse(with_docs), scratch).collect())

    docs = [document(2, 9.0), document(3, 2.0), document(6, None)]
    # Day 3 is filled, so day 4 has a known change too; day 2 stays as it was landed.
    assert run(*docs) == [(day(3), 1, 0, 1, 0, 1, 0, 0), (day(4), 0, 1, 1, 0, 1, 0, 0)]
    assert [r["path"] for r in spark.read.parquet(f"{scratch}/unreadable").collect()] == [document(6, None)[0]]
    assert spark.read.parquet(f"{scratch}/checks").where("status = 'error'").count() == 1  # the days still missing
    assert run(*docs) == []
    assert run(*docs, document(3, 7.0), document(5, 3.0)) == [(day(5), 1, 0, 1, 0, 1, 0, 0)]
    stored = {r["price_date"]: float(r["market_price"]) for r in spark.read.parquet(f"{scratch}/fact").collect()}
    assert stored == {day(1): 1, day(2): 1, day(3): 2, day(4): 1, day(5): 3, day(8): 1}
