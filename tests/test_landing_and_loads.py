"""Write-once landing, high-water-mark loads, upserts and replays."""

import datetime as dt

from builders import day, price_row, raw_tables
from tidemark import schemas
from tidemark.plans import loads
from tidemark.plans.warehouse import Warehouse


def rows_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICE_ROWS)


def row(product, n, market):
    return (product, 1, "Normal", None, None, None, market, None, day(n))


def fact_rows(spark, series):
    prices = [price_row(1, "Normal", n, p, landed=dt.datetime.combine(day(land), dt.time(4))) for n, p, land in series]
    return Warehouse(raw_tables(spark, prices))


def brute_force_replay(fact_rows_with_landing):
    """Apply landing days one at a time, as the scheduled job does."""
    by_day = {}
    for r in fact_rows_with_landing:
        by_day.setdefault(r["landed_at"].date(), []).append(r)
    kept, mark = [], None
    for d in sorted(by_day):
        batch = [r for r in by_day[d] if mark is None or r["price_date"] > mark]
        kept += batch
        if kept:
            mark = max(r["price_date"] for r in kept)
    return sorted((r["card_printing_key"], r["price_date"]) for r in kept)


def test_replay_matches_stepwise_load(spark):
    # Day 3 lands late (after day 5), so the replay must leave it out.
    wh = fact_rows(spark, [(1, 1.0, 2), (2, 1.0, 3), (4, 1.0, 5), (5, 1.0, 6), (3, 2.0, 8), (6, 1.0, 8), (7, 1.0, 9)])
    replay = loads.replay_daily_increments(wh.fact_enriched)
    got = sorted((r["card_printing_key"], r["price_date"]) for r in replay.collect())
    assert got == brute_force_replay(wh.fact_enriched.collect())
    assert day(3) not in {d for _, d in got}
    parity = loads.table_parity(wh.fact, replay).first()
    assert parity["only_in_full"] == 1 and parity["only_in_incremental"] == 0 and not parity["in_parity"]


def test_late_landed_days(spark):
    prices = [
        price_row(1, "Normal", 1, 1.0, landed=dt.datetime(2024, 6, 2, 4)),
        price_row(1, "Normal", 2, 1.0, landed=dt.datetime(2024, 6, 3, 4)),
        price_row(1, "Normal", 3, 1.0, landed=dt.datetime(2024, 6, 9, 4)),
        price_row(2, "Normal", 3, 1.0, landed=dt.datetime(2024, 6, 9, 4)),
        price_row(1, "Normal", 4, 1.0, landed=dt.datetime(2024, 6, 5, 4)),
    ]
    out = loads.late_landed_days(spark.createDataFrame(prices, schemas.PRICES)).collect()
    assert [(r["price_date"], r["mark_date"], r["n_rows"]) for r in out] == [(day(3), day(4), 2)]


def test_restatement_fails_on_a_repeated_key(spark):
    import pytest

    wh = Warehouse(raw_tables(spark, [price_row(1, "Normal", 1, 1.0)]))
    clash = wh.with_prices(
        spark.createDataFrame([price_row(1, "Normal", 1, 2.0), price_row(1, "Normal", 1, 3.0)], schemas.PRICES)
    ).fact
    with pytest.raises(Exception, match="repeats a printing-day key"):
        loads.restate_fact_days(wh.fact, clash).collect()


def test_in_order_landing_keeps_full_and_incremental_in_parity(spark):
    # Each day lands the morning after it: no day falls behind the mark.
    wh = fact_rows(spark, [(n, float(n), n + 1) for n in range(1, 12)])
    parity = loads.table_parity(wh.fact, loads.replay_daily_increments(wh.fact_enriched)).first()
    assert parity["in_parity"] and parity["full_rows"] == 11 and parity["incremental_rows"] == 11
