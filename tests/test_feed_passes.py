"""Jobs that need several models bring the raw feed's rows together once, not once per model."""

import pytest
from builders import day

from tidemark import jobs
from tidemark.plans import loads, staging


@pytest.fixture()
def passes(monkeypatch):
    """The feeds whose rows were dealt by product."""
    dealt, given = [], staging.distinct_price_rows
    monkeypatch.setattr(staging, "distinct_price_rows", lambda rows: dealt.append(rows) or given(rows))
    return dealt


def test_backfill_deals_the_feed_once(spark, data_dir, passes):
    assert jobs.backfill_run(spark, str(data_dir / "sf0.001")).count() > 0
    assert len(passes) == 1


@pytest.mark.parametrize("name", ["extend_price_metrics", "quality_history", "apply_release_corrections", "incremental_fact_load"])
def test_other_jobs_deal_the_feed_once(spark, data_dir, passes, name):
    assert getattr(jobs, name)(spark, str(data_dir / "sf0.001")).count() > 0
    assert len(passes) == 1


@pytest.mark.parametrize("name", ["replay_daily_increments", "exclusion_rates", "continuity_breakdown"])
def test_plans_with_several_uses_of_the_fact_read_it_stored(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(productId" not in plan


def test_streamed_fact_is_compressed(spark, data_dir):
    assert all(f.endswith(".zstd.parquet") for f in jobs.stream_fact_append(spark, str(data_dir / "sf0.001")).inputFiles())


def test_parity_compares_rows_only_on_days_that_differ(spark):
    schema = "price_date date, low double, high double"
    full = spark.createDataFrame([(day(1), 1.0, None), (day(2), 2.0, None), (day(2), 2.0, None), (None, 3.0, 3.0)], schema)
    other = spark.createDataFrame([(day(1), None, 1.0), (day(2), 2.0, None), (None, 3.0, 3.0)], schema)
    parity = loads.table_parity(full, other)
    assert tuple(parity.first()) == (4, 3, 2, 1, False)
    assert "LeftSemi" in parity._jdf.queryExecution().executedPlan().toString()
    assert tuple(loads.table_parity(full, full).first()) == (4, 4, 0, 0, True)
