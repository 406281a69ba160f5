"""Large tables are dealt to tasks without a sort on the way, and only as often as needed."""

import pytest

from tidemark import jobs
from tidemark.plans import price_models, quality, staging, warehouse
from tidemark.session import deal


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("name", ["build_daily_price_fact", "build_price_metrics", "price_snapshots"])
def test_price_rows_are_dealt_to_no_more_tasks_than_need_no_sort(spark, data_dir, many_partitions, name):
    text = plan_text(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    dealt = [line for line in text.splitlines() if "Exchange hashpartitioning(productId" in line]
    assert len(dealt) == 1 and ", 200)" in dealt[0]


def test_tasks_grow_with_rows_that_would_not_fit_them(spark):
    assert deal(spark.range(10), "id", at_least=300).rdd.getNumPartitions() == 300


def test_price_drivers_sum_up_the_rows_once(spark, data_dir, monkeypatch):
    stored, given = [], price_models.materialize
    monkeypatch.setattr(price_models, "materialize", lambda rows, session, name: stored.append(name) or given(rows, session, name))
    assert jobs.price_drivers(spark, str(data_dir / "sf0.001")).count() > 0
    assert stored == ["price-cells"]


@pytest.mark.parametrize("name, times", [("set_completion_cost", 1), ("card_printings", 0)])
def test_feed_is_dealt_once_at_most(spark, data_dir, monkeypatch, name, times):
    feeds, given = [], staging.distinct_price_rows
    monkeypatch.setattr(staging, "distinct_price_rows", lambda rows: feeds.append(rows) or given(rows))
    assert getattr(jobs, name)(spark, str(data_dir / "sf0.001")).count() > 0
    assert len(feeds) == times


def test_restated_fact_stays_where_it_was_built(spark, data_dir):
    text = plan_text(jobs.restate_fact_days(spark, str(data_dir / "sf0.001")))
    target = text.split("Union", 1)[1]
    assert "LeftAnti" not in text and "hashpartitioning(card_printing_key" not in target.split("_restated", 1)[0]


def test_checked_rows_are_dealt_without_a_sort(spark, data_dir, many_partitions):
    text = plan_text(quality.quality_report(jobs.warehouse(spark, str(data_dir / "sf0.001"))))
    dealt = [line for line in text.splitlines() if "hashpartitioning(_key0" in line and "REPARTITION" in line]
    assert dealt and all(", 200)" in line for line in dealt)


def test_stored_price_rows_are_checked_where_they_lie(spark, data_dir):
    text = plan_text(jobs.quality_report(spark, str(data_dir / "sf0.001")))
    moved = [line for line in text.splitlines() if "Exchange hashpartitioning(" in line and ("_key1" in line or "product_id" in line)]
    assert "Bucketed: true" in text and "REPARTITION" not in text and not moved


def test_recovery_stores_the_fact_but_not_the_staged_rows(spark, data_dir, monkeypatch):
    stored, given = [], warehouse.materialize
    monkeypatch.setattr(warehouse, "materialize", lambda rows, session, name: stored.append(name) or given(rows, session, name))
    jobs.recover_late_fact_days(spark, str(data_dir / "sf0.001"))
    assert "staged-prices" not in stored
