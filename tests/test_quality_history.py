"""Check results by day: their sums, and which days are checked again."""

from builders import day, price_row, product_row, raw_tables
from tidemark.plans import quality_history
from tidemark.plans.quality_history import update_history
from tidemark.plans.warehouse import Warehouse


def warehouse(spark, prices):
    return Warehouse(raw_tables(spark, prices, products=[product_row(1), product_row(2)]))


def failures(history):
    return {(r["check_name"], r["price_date"]): (r["n_rows"], r["failures"], r["status"]) for r in history.collect()}


def test_only_changed_days_are_checked_again(spark, scratch, monkeypatch):
    checked, results = [], quality_history.results_by_day
    monkeypatch.setattr(quality_history, "results_by_day", lambda wh, since=None: checked.append(since) or results(wh, since))
    prices = [price_row(1, "Normal", n, 1.0) for n in (1, 2, 3)]
    prices += [price_row(1, "Normal", 2, 2.0), price_row(None, "Normal", 3, 1.0), price_row(2, "Normal", 3, None)]
    got = failures(update_history(warehouse(spark, prices), scratch))
    assert got["prices.productId:not_null", day(3)] == (3, 1, "error")
    assert got["prices.subTypeName:not_null", day(3)] == (3, 0, "pass")
    for table in ("stage_prices", "price_snapshots", "build_daily_price_fact", "build_price_metrics"):
        assert got[f"{table}:unique", day(2)] == (2, 1, "error")
        assert got[f"{table}:unique", day(1)] == (1, 0, "pass")
    assert got["build_price_metrics:unique", day(3)][0] == 1 and got["stage_prices:unique", day(3)][0] == 2
    assert len(got) == 8 * 3

    # The same feed: nothing to check. A new day: only that one. A changed day: from it on.
    assert failures(update_history(warehouse(spark, prices), scratch)) == got
    later = [*prices, price_row(1, "Normal", 4, 90.0)]
    got = failures(update_history(warehouse(spark, later), scratch))
    assert got["build_price_metrics.pct_change_1d:between", day(4)] == (1, 1, "warn")
    mended = [p for p in later if p[0] is not None]
    got = failures(update_history(warehouse(spark, mended), scratch))
    assert got["prices.productId:not_null", day(3)] == (2, 0, "pass")
    assert checked == [day(1), day(4), day(3)]
    assert got == failures(results(warehouse(spark, mended)))
