"""Each data-quality check passes on clean input and fails on a bad one."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import day, price_row, product_row, raw_tables
from tidemark.operators import checks as C
from tidemark.plans import quality
from tidemark.plans.warehouse import Warehouse


def test_generic_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None)], "k long, v string")
    assert C.not_null(df, "k").count() == 1
    assert C.unique(df, "k").collect()[0]["count"] == 2
    assert C.unique_combination(df, ["k"]).count() == 1
    parent = spark.createDataFrame([(1,)], "id long")
    assert C.relationship(df, "k", parent, "id").count() == 1
    assert {r["v"] for r in C.accepted_values(df, "v", ["a", "b"]).collect()} == {"c"}


def test_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(1000.0, 1.0), (1000.0001, 1.0), (5000.0, 0.5)], "c double, base double")
    out = C.between(df, "c", -99, 1000, F.col("base") >= 1).collect()
    assert [r["c"] for r in out] == [1000.0001]


def test_freshness_levels(spark):
    df = spark.createDataFrame([(dt.date(2025, 4, 25),)], "price_date date")
    status = lambda as_of: C.freshness(df, "price_date", as_of).first()["status"]
    assert status("2025-04-26T00:00:00") == "pass"
    assert status("2025-04-28T00:00:00") == "warn"
    assert status("2025-05-01T00:00:00") == "error"
    assert C.freshness(df, "price_date", "2025-04-30T00:00:00").first()["age_hours"] == 120.0


def test_date_gaps(spark):
    df = spark.createDataFrame([(day(1),), (day(3),), (day(3),), (day(4),)], "price_date date")
    assert [(r["prev_date"], r["gap_days"]) for r in C.date_gaps(df).collect()] == [(day(1), 2)]


def test_quality_report_flags_errors(spark):
    prices = [price_row(1, "Normal", 1, 1.0), price_row(1, "Cosmos Holofoil", 1, 1.0), price_row(2, "Normal", 1, 1.0)]
    wh = Warehouse(raw_tables(spark, prices, products=[product_row(1), product_row(2, group=77)]))
    report = {r["check_name"]: r for r in quality.quality_report(wh).collect()}
    assert report["card_printings.printing_type:accepted_values"]["status"] == "error"
    assert report["stage_products.group_id:relationships"]["failures"] == 1
    assert report["card_printings.card_printing_key:unique"]["status"] == "pass"
    with pytest.raises(C.QualityGateError):
        C.enforce(quality.quality_report(wh))


def test_raw_source_checks(spark):
    prices = [price_row(None, "Normal", 1, 1.0), price_row(1, "Normal", 1, 1.0)]
    raw = raw_tables(spark, prices, products=[product_row(1), product_row(1)])
    out = {r["check_name"]: (r["failures"], r["status"]) for r in quality.raw_source_checks(raw.prices, raw.products, raw.card_sets).collect()}
    assert out["prices.productId:not_null"] == (1, "error")
    assert out["products.productId:unique"] == (1, "error")
    assert out["card_sets.groupId:unique"] == (0, "pass")
    assert len(out) == 7


def test_dropped_rows_add_up(spark):
    row = price_row(1, "Normal", 1, 1.0)
    prices = [row, row, price_row(None, "Normal", 1, 1.0), price_row(3, "Normal", 1, 1.0), price_row(1, "Normal", 2, None)]
    wh = Warehouse(raw_tables(spark, prices))
    out = {r["stage"]: r["n_rows"] for r in quality.dropped_rows_by_stage(wh).collect()}
    assert out["null_key"] == 1 and out["repeated_row"] == 1 and out["uncatalogued"] == 1
    assert out["no_market_price"] == 1 and out["kept"] == 1
    assert sum(out.values()) == len(prices)


def test_keys_of_several_columns_are_dealt_by_the_first(spark):
    rows = spark.sql("SELECT * FROM VALUES ('a', 1), ('a', 1), ('a', 2), ('b', 1), (null, 1), (null, 1) AS t(series, day)")
    report = C.summarize([C.TableChecks("prices", rows, ("series", "day"))])
    assert report.first()["failures"] == 2
    plan = report._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(dealt) == 1 and "_key0" in dealt[0] and "_key1" not in dealt[0]


def test_missing_parents_count_all_rows_of_a_series(spark):
    child = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "c"), (4, "c"), (4, "c")], "product long, series string")
    parent = spark.createDataFrame([("b",), (None,)], "series string")
    for dealt_by in (None, "product"):
        missing = C.relationship_by_series(child, "series", parent, "series", dealt_by)
        assert sorted((r["series"], r["count"]) for r in missing.collect()) == [("a", 2), ("c", 3)]
        rule = C.Rule("series", "relationships", C.ERROR, violations=missing, counted="count")
        assert C.summarize([C.TableChecks("prices", child, rules=[rule])]).first()["failures"] == 5


def test_keys_of_dealt_rows_repeat_as_in_others(spark):
    rows = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (1, "a", 2), (2, "b", 1), (None, None, 1), (None, None, 1)], "product long, series string, day int")
    for dealt_by in (None, "product"):
        assert C.summarize([C.TableChecks("prices", rows, ("series", "day"), dealt_by=dealt_by)]).first()["failures"] == 2
