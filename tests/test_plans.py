"""Physical plan shapes that the jobs rely on to scale."""

import pytest

from tidemark import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["release_decay_index", "build_price_metrics", "printing_premium", "daily_price_profile", "stage_products", "quality_report"],
)
def test_no_python_in_plans(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_metrics_use_one_window_and_two_price_shuffles(spark, root):
    text = plan_text(jobs.build_price_metrics(spark, root))
    # One window removes identical raw rows, one computes the metrics. Both find the rows
    # dealt by product, by the only shuffle of the feed.
    assert text.count("Window [") == 2
    shuffles = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len([s for s in shuffles if "hashpartitioning(productId" in s]) == 1
    assert not [s for s in shuffles if "landed_at" in s or "card_printing_key" in s]


def test_raw_rows_are_not_combined_before_they_are_dealt(spark, root):
    # A table of all distinct rows of a task would not fit its memory.
    text = plan_text(jobs.stage_prices(spark, root))
    assert "Aggregate" not in text and text.count("Exchange") == 1


def test_filters_reach_the_scan(spark, root):
    df = jobs.release_decay_index(spark, root)
    text = df._jdf.queryExecution().sparkPlan().toString()
    scan = [line for line in text.splitlines() if "prices.parquet" in line][0]
    pushed = scan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for predicate in ("IsNotNull(productId)", "IsNotNull(subTypeName)", "IsNotNull(marketPrice)"):
        assert predicate in pushed


def test_catalog_staging_needs_no_shuffle(spark, root):
    assert "Exchange" not in plan_text(jobs.stage_products(spark, root))
    assert "Exchange" not in plan_text(jobs.flatten_catalog_attributes(spark, root))


def test_top_movers_limit_each_day_before_the_shuffle(spark, root):
    text = jobs.top_daily_movers(spark, root)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("name", ["build_daily_price_fact", "build_price_metrics", "release_decay_index", "price_snapshots"])
def test_one_feed_scan_and_no_scratch_copy(spark, root, name):
    text = getattr(jobs, name)(spark, root)._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in text.splitlines() if "Scan" in line]
    assert len([s for s in scans if "prices.parquet" in s]) == 1
    assert not [s for s in scans if "ExistingRDD" in s or "/tidemark/" in s.replace(root, "")]


def test_product_attributes_are_broadcast_to_the_price_rows(spark, root):
    text = plan_text(jobs.build_daily_price_fact(spark, root))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_landing_checks_landed_days_with_a_broadcast_anti_join(spark, root):
    text = plan_text(jobs.land_price_documents(spark, root))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


def test_quality_report_computes_the_metrics_once(spark, root):
    text = jobs.quality_report(spark, root)._jdf.queryExecution().sparkPlan().toString()
    assert text.count("Window [") == 2  # the metrics, and the one-row-per-day calendar of the gap check
    # Each table once for all rules on its own rows; the others need a second table.
    assert text.count("Scan parquet") <= 23


def test_raw_checks_read_the_feed_once(spark, root):
    text = jobs.raw_source_checks(spark, root)._jdf.queryExecution().sparkPlan().toString()
    assert len([line for line in text.splitlines() if "prices.parquet" in line]) == 1
