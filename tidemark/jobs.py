"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

A job reads the tables it needs below ``root`` (``<root>/<table>.parquet``),
composes the warehouse plans and returns the result as a lazy DataFrame,
except where the job's purpose is to write (landing, loads, the daily run),
in which case it writes below the session's checkpoint root and returns
what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.checks import freshness
from tidemark.operators.series import movement_metrics
from tidemark.plans import (
    analyses,
    catalog_refresh,
    loads,
    market_studies,
    metric_updates,
    price_models,
    publish,
    quality,
    repairs,
    staging,
)
from tidemark.plans import warehouse as W
from tidemark.plans.backfill import backfill
from tidemark.plans.daily_run import run_daily_refresh
from tidemark.plans.quality_history import update_history
from tidemark.plans.warehouse import Warehouse, metrics_of_fact
from tidemark.schemas import FACT_COLUMNS, METRIC_COLUMNS, PRICE_ROWS
from tidemark.session import materialize, scratch_path
from tidemark.sources import catalog, documents, landing, sinks
from tidemark.sources.series_store import SeriesStore
from tidemark.sources.tables import read_table, read_tables
from tidemark.sources.versions import VersionedTables
from tidemark.streaming.fact import start_fact_append
from tidemark.streaming.landing import start_document_landing
from tidemark.streaming.monitor import read_monitor, start_feed_monitor
from tidemark.streaming.sources import read_table_stream

# Day the catalog was pulled; sets published on it carry a placeholder date.
CATALOG_PULL_DATE = "2025-04-30"


def warehouse(spark: SparkSession, root: str, write_once: bool = False) -> Warehouse:
    """The warehouse over the raw tables below ``root``.

    Lazily composed by default; with ``write_once`` the staged rows, the
    printings and the fact are written once below the checkpoint root.
    """
    return Warehouse(read_tables(spark, root), write_once=write_once)


# Staging and the star schema


def stage_prices(spark: SparkSession, root: str) -> DataFrame:
    """Typed printing-day price rows with a surrogate printing key."""
    return warehouse(spark, root).staged_prices


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    """Typed catalog products with six attributes pivoted into columns."""
    return staging.stage_products(read_table(spark, root, "products"))


def stage_sets(spark: SparkSession, root: str) -> DataFrame:
    """Typed catalog sets."""
    return staging.stage_sets(read_table(spark, root, "card_sets"))


def observed_printings(spark: SparkSession, root: str) -> DataFrame:
    """Every printing seen in the price feed."""
    return W.observed_printings(warehouse(spark, root).staged_prices)


def card_printings(spark: SparkSession, root: str) -> DataFrame:
    """Observed printings with catalog attributes, set and corrected release facts."""
    return warehouse(spark, root).printings


def price_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Staged price rows of known printings with release age and flags."""
    return warehouse(spark, root).snapshots


def printing_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The single-card printing dimension with rarity tier and eligibility."""
    return warehouse(spark, root).dimension


def build_daily_price_fact(spark: SparkSession, root: str) -> DataFrame:
    """The published daily price fact of single-card printings."""
    return warehouse(spark, root).fact


def build_price_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Gap-aware movement metrics per printing and day."""
    return warehouse(spark, root).metrics


# Analyses


def release_decay_index(spark: SparkSession, root: str) -> DataFrame:
    """Median price per tier and release-age bucket, indexed to the first bucket."""
    return analyses.release_decay_index(warehouse(spark, root).metrics_enriched)


def release_decay_display(spark: SparkSession, root: str) -> DataFrame:
    """The decay index for display: tiers as rows, age buckets as columns."""
    return analyses.decay_display(release_decay_index(spark, root))


def approx_release_decay_index(spark: SparkSession, root: str) -> DataFrame:
    """The decay index with approximate medians."""
    return analyses.approx_release_decay_index(warehouse(spark, root).metrics_enriched)


def cohort_release_decay(spark: SparkSession, root: str) -> DataFrame:
    """The decay index over printings observed in all four age buckets."""
    return analyses.cohort_release_decay(warehouse(spark, root).metrics_enriched)


def bucket_population(spark: SparkSession, root: str) -> DataFrame:
    """Distinct printings and rows per tier and age bucket."""
    return analyses.bucket_population(warehouse(spark, root).metrics_enriched)


def approx_bucket_population(spark: SparkSession, root: str) -> DataFrame:
    """Bucket population with approximate distinct printing counts."""
    return analyses.bucket_population(warehouse(spark, root).metrics_enriched, approximate=True)


def sealed_vs_single_decay(spark: SparkSession, root: str) -> DataFrame:
    """Median price by release age for sealed goods against single cards."""
    return analyses.sealed_vs_single_decay(warehouse(spark, root).snapshots)


def sealed_single_premium(spark: SparkSession, root: str) -> DataFrame:
    """Sealed goods against single cards of the same set and release age."""
    wh = warehouse(spark, root)
    return analyses.sealed_single_premium(wh.snapshots, wh.products, wh.single_card_products)


def set_release_curves(spark: SparkSession, root: str) -> DataFrame:
    """Median card price per set by weeks since release."""
    return analyses.set_release_curves(warehouse(spark, root).metrics_enriched)


def printing_premium(spark: SparkSession, root: str) -> DataFrame:
    """Reverse Holofoil over Normal premium per rarity tier."""
    return analyses.printing_premium(warehouse(spark, root).metrics_enriched)


def premium_by_set(spark: SparkSession, root: str) -> DataFrame:
    """Reverse Holofoil over Normal premium per set."""
    return analyses.premium_by_set(warehouse(spark, root).metrics_enriched)


def price_coverage_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Share of fact rows with a market price, per tier."""
    return analyses.price_coverage_by_tier(warehouse(spark, root).fact_enriched)


def extreme_move_rates(spark: SparkSession, root: str) -> DataFrame:
    """Extreme daily move rates per prior-price band."""
    return analyses.extreme_move_rates(warehouse(spark, root).metrics)


def daily_move_bound_violations(spark: SparkSession, root: str) -> DataFrame:
    """Material daily changes outside -99 to 1000 (warn)."""
    return analyses.daily_move_bound_violations(warehouse(spark, root).metrics)


def weekly_move_bound_violations(spark: SparkSession, root: str) -> DataFrame:
    """Material weekly changes outside -99 to 2000 (warn)."""
    return analyses.weekly_move_bound_violations(warehouse(spark, root).metrics)


def outliers_by_direction(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-bounds daily moves split into rises and falls."""
    return analyses.outliers_by_direction(daily_move_bound_violations(spark, root))


def outliers_by_date(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The dates with the most out-of-bounds daily moves."""
    return analyses.outliers_by_date(daily_move_bound_violations(spark, root), k)


def daily_price_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-day row counts, mean and median market price of the fact."""
    return analyses.daily_price_profile(warehouse(spark, root).fact)


def approx_daily_price_profile(spark: SparkSession, root: str) -> DataFrame:
    """The daily profile with approximate median and distinct printings."""
    return analyses.daily_price_profile(warehouse(spark, root).fact, approximate=True)


def continuity_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Metric rows classed as first, consecutive, feed seam or true gap."""
    wh = _with_stored_fact(warehouse(spark, root))
    return analyses.continuity_breakdown(wh.metrics, wh.fact)


def feed_date_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Feed-wide calendar gaps in the fact."""
    return analyses.feed_date_gaps(warehouse(spark, root).fact)


def monthly_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Days present per month of the fact against days in the month."""
    return analyses.monthly_completeness(warehouse(spark, root).fact)


def printing_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Printings and price rows per printing type."""
    wh = warehouse(spark, root)
    return analyses.printing_type_counts(wh.printings, wh.staged_prices)


def rarity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Printings per rarity text among single cards, with its tier."""
    return analyses.rarity_counts(warehouse(spark, root).dimension)


def unmapped_rarities(spark: SparkSession, root: str) -> DataFrame:
    """Rarity texts that fall to the unmapped tier."""
    wh = warehouse(spark, root)
    return analyses.unmapped_rarities(wh.dimension, wh.fact)


def exclusion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of presale fact rows and of metric rows without a change."""
    wh = _with_stored_fact(warehouse(spark, root))
    return analyses.exclusion_rates(wh.fact, wh.metrics)


def distance_from_all_time_high(spark: SparkSession, root: str) -> DataFrame:
    """Per printing: latest price against its all-time high."""
    return analyses.distance_from_all_time_high(warehouse(spark, root).metrics)


def eligible_release_range(spark: SparkSession, root: str) -> DataFrame:
    """Release date range of cohort-eligible sets."""
    return analyses.eligible_release_range(warehouse(spark, root).printings)


def top_daily_movers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per day, the printings with the largest material daily rises."""
    return analyses.top_daily_movers(warehouse(spark, root).metrics, k)


def series_gap_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per printing: coverage, span and gaps of its daily series."""
    return analyses.series_gap_profile(warehouse(spark, root).fact)


def tier_daily_median_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily median market price per rarity tier."""
    return analyses.tier_daily_median_series(warehouse(spark, root).metrics_enriched)


def price_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How much tier, printing type and release age each change a card's price within its set."""
    return price_models.price_drivers(warehouse(spark, root).metrics_enriched)


def tier_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Chained daily price index per rarity tier over the same printings."""
    return price_models.tier_price_index(warehouse(spark, root).metrics_enriched)


def set_completion_cost(spark: SparkSession, root: str) -> DataFrame:
    """What one copy of every card of a set costs, day by day."""
    wh = warehouse(spark, root)
    return market_studies.set_completion_cost(wh.metrics_enriched, wh.dimension)


def outlier_aftermath(spark: SparkSession, root: str) -> DataFrame:
    """Whether each implausible daily move lasted."""
    return market_studies.outlier_aftermath(warehouse(spark, root).metrics)


def printing_volatility(spark: SparkSession, root: str) -> DataFrame:
    """How much each printing's price swings, next to its tier."""
    return market_studies.printing_volatility(warehouse(spark, root).metrics_enriched)


def catalog_match_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per set, how many cards set code and collector number identify."""
    return market_studies.catalog_match_keys(stage_products(spark, root), stage_sets(spark, root))


def attribute_pivot_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Products whose pivoted attributes repeat with different values."""
    return staging.attribute_pivot_conflicts(read_table(spark, root, "products"))


def release_date_audit(spark: SparkSession, root: str, extract_date: str = CATALOG_PULL_DATE) -> DataFrame:
    """Sets whose published date is the catalog pull day, and their overrides."""
    return quality.release_date_audit(warehouse(spark, root), extract_date)


def unreviewed_recent_releases(
    spark: SparkSession, root: str, as_of: str = CATALOG_PULL_DATE, window_days: int = 30
) -> DataFrame:
    """Recently published sets without an override (warn)."""
    return quality.unreviewed_recent_releases(warehouse(spark, root), as_of, window_days)


# Checks


def raw_source_checks(spark: SparkSession, root: str) -> DataFrame:
    """The declared checks on the raw feed and catalog."""
    raw = read_tables(spark, root)
    return quality.raw_source_checks(raw.prices, raw.products, raw.card_sets)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every declared check of the staged, intermediate and mart tables."""
    return quality.quality_report(warehouse(spark, root, write_once=True))


def quality_history(spark: SparkSession, root: str) -> DataFrame:
    """Result of every daily check for each price day."""
    return update_history(warehouse(spark, root, write_once=True), scratch_path(spark, "quality-history"))


def null_price_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw price rows missing a product id or printing type."""
    return quality.null_price_keys(read_table(spark, root, "prices"))


def duplicate_price_keys(spark: SparkSession, root: str) -> DataFrame:
    """Printing-day keys repeated in the raw feed."""
    return quality.duplicate_price_keys(read_table(spark, root, "prices"))


def duplicate_product_ids(spark: SparkSession, root: str) -> DataFrame:
    """Product ids listed more than once in the raw catalog."""
    return quality.duplicate_product_ids(read_table(spark, root, "products"))


def orphan_product_sets(spark: SparkSession, root: str) -> DataFrame:
    """Staged products whose set is missing."""
    return quality.orphan_product_sets(warehouse(spark, root))


def uncatalogued_price_products(spark: SparkSession, root: str) -> DataFrame:
    """Priced products missing from the catalog."""
    return quality.uncatalogued_price_products(warehouse(spark, root))


def unknown_printing_types(spark: SparkSession, root: str) -> DataFrame:
    """Printing types outside the accepted seven (error)."""
    return quality.unknown_printing_types(warehouse(spark, root).printings)


def printings_without_release_date(spark: SparkSession, root: str) -> DataFrame:
    """Printings whose release date is unknown (warn)."""
    return quality.printings_without_release_date(warehouse(spark, root).printings)


def price_freshness(spark: SparkSession, root: str, as_of: str = f"{CATALOG_PULL_DATE}T00:00:00") -> DataFrame:
    """Freshness of the landed feed at ``as_of``: pass, warn or error."""
    return freshness(read_table(spark, root, "prices"), "price_date", as_of)


def dropped_rows_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Where the build drops each raw price row."""
    return quality.dropped_rows_by_stage(warehouse(spark, root))


# Ingest


def flatten_catalog_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The catalog's nested attribute lists as long attribute rows."""
    return catalog.flatten_catalog_attributes(read_table(spark, root, "products"))


def parse_price_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Price rows of documents read as live responses."""
    return documents.parse_envelopes(read_table(spark, root, "price_docs"))


def read_archive_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price rows of documents read as archive files."""
    return documents.read_archive_prices(read_table(spark, root, "price_docs"))


def quarantined_price_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that cannot be landed, with the reason."""
    return documents.quarantined_documents(read_table(spark, root, "price_docs"))


def land_price_documents(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Archive document rows for days the feed has not landed, within ``[start, end]``."""
    return landing.document_rows_to_land(
        read_table(spark, root, "price_docs"), read_table(spark, root, "prices"), start, end
    )


def pending_landing_dates(
    spark: SparkSession,
    root: str,
    start: str | None = None,
    end: str = CATALOG_PULL_DATE,
    as_of: str = CATALOG_PULL_DATE,
) -> DataFrame:
    """Days in ``[start, end]`` not landed yet, routed live or archive.

    ``start`` defaults to the feed's first day.
    """
    prices = read_table(spark, root, "prices")
    if start is None:
        start = prices.agg(F.min("price_date")).first()[0]
    return landing.pending_landing_dates(prices, start, end, as_of)


# Loads


def _latest_landing_day(prices: DataFrame):
    return prices.agg(F.max(F.to_date("landed_at"))).first()[0]


def _landed_before(wh: Warehouse, cutoff: str | None) -> Warehouse:
    """The fact of rows landed before ``cutoff`` (default: the start of the latest landing day).

    Each fact row comes from one landed row, so it is found in the fact of all rows.
    """
    cutoff = str(_latest_landing_day(wh.raw.prices)) if cutoff is None else cutoff
    earlier = wh.fact_enriched.where(F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz"))
    return wh.with_models(fact_enriched=earlier)


def _with_stored_fact(wh: Warehouse) -> Warehouse:
    """The warehouse with its fact written once, for jobs that read it several times."""
    return wh.with_models(fact_enriched=materialize(wh.fact_enriched, wh.raw.prices.sparkSession, "fact"))


def incremental_fact_load(spark: SparkSession, root: str, cutoff: str | None = None) -> DataFrame:
    """The fact after loading, by high-water mark, the rows landed since ``cutoff``.

    The target is the fact built from rows landed before ``cutoff`` (default:
    the start of the latest landing day); the source is the fact from all rows.
    """
    wh = _with_stored_fact(warehouse(spark, root))
    return loads.incremental_fact_load(_landed_before(wh, cutoff).fact, wh.fact)


def replay_daily_increments(spark: SparkSession, root: str) -> DataFrame:
    """The fact a daily high-water-mark load would hold after every landing day."""
    return loads.replay_daily_increments(_with_stored_fact(warehouse(spark, root)).fact_enriched)


def refresh_parity(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild against the incrementally replayed fact."""
    wh = _with_stored_fact(warehouse(spark, root))
    return loads.table_parity(wh.fact, loads.replay_daily_increments(wh.fact_enriched))


def restate_fact_days(spark: SparkSession, root: str) -> DataFrame:
    """The fact after upserting the archive documents' rows by printing and day."""
    wh = Warehouse(read_tables(spark, root, with_docs=True))
    batch = wh.with_prices(documents.read_archive_prices(wh.raw.price_docs)).fact_enriched
    return loads.restate_fact_days(wh.fact_enriched, batch, dealt_by="product_id")


def late_landed_days(spark: SparkSession, root: str) -> DataFrame:
    """Feed days that landed behind the high-water mark."""
    return loads.late_landed_days(read_table(spark, root, "prices"))


# Publishing and repairs (they write below the session's checkpoint root)


def publish_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build and check all models; publish those that pass and build only on published ones."""
    tables = VersionedTables(spark, scratch_path(spark, "published"))
    return publish.publish_warehouse(warehouse(spark, root), tables).models


def refresh_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The printing dimension rebuilt from the catalog as landed in flat tables."""
    return catalog_refresh.refresh_catalog(read_tables(spark, root), VersionedTables(spark, scratch_path(spark, "catalog")))


def recover_late_fact_days(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of late days that the daily load never took, added to the stored fact."""
    wh = _with_stored_fact(warehouse(spark, root))
    path = scratch_path(spark, "stored-fact")
    sinks.overwrite_table(loads.replay_daily_increments(wh.fact_enriched), path, partition_by="price_date")
    added = repairs.recover_late_days(wh.fact, path)
    repaired = spark.read.schema(wh.fact.schema).parquet(path)
    sinks.overwrite_table(metrics_of_fact(repaired, wh.dimension), scratch_path(spark, "metrics"))
    return added


def backfill_run(spark: SparkSession, root: str) -> DataFrame:
    """Days that archive documents fill or change in the fact and the metrics."""
    return backfill(Warehouse(read_tables(spark, root, with_docs=True)), scratch_path(spark, "backfill"))


def extend_price_metrics(spark: SparkSession, root: str, cutoff: str | None = None) -> DataFrame:
    """Metric rows of the days that an incremental load brings, added to the stored metrics.

    The stored metrics are those of the load's target, as in ``incremental_fact_load``.
    """
    wh = _with_stored_fact(warehouse(spark, root))
    target = _landed_before(wh, cutoff)
    base = scratch_path(spark, "stored-metrics")
    stored = metric_updates.StoredMetrics(VersionedTables(spark, f"{base}/state"), f"{base}/metrics")
    mark, newest = (w.fact.agg(F.max("price_date")).first()[0] for w in (target, wh))
    if mark is not None:
        stored.rebuild(W.metric_population(target.fact_enriched), mark)
    added = stored.extend(W.metric_population(wh.fact_enriched), newest)
    metric_updates.bound_checks(added).write.parquet(f"{base}/checks")
    return added


def fact_by_printing(spark: SparkSession, root: str) -> DataFrame:
    """The price metrics, read from a fact that is stored by printing: no row moves between tasks.

    All printings of a product share a bucket, as the fact's rows lie when they are built.
    """
    store = SeriesStore(VersionedTables(spark, scratch_path(spark, "fact-by-printing")), key="product_id")
    store.replace(warehouse(spark, root).fact_enriched, dealt=True)
    return movement_metrics(W.metric_population(store.read()), key=["product_id", "printing_type"]).select(*METRIC_COLUMNS)


def apply_release_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Stored fact rows that the release overrides change, with their new and old values."""
    wh = warehouse(spark, root)
    wh = wh.with_models(staged_with_landing=materialize(wh.staged_with_landing, spark, "staged-prices"))
    path = scratch_path(spark, "stored-fact")
    uncorrected = wh.with_overrides(wh.raw.release_overrides.limit(0))
    uncorrected = uncorrected.with_models(staged_with_landing=wh.staged_with_landing)
    sinks.overwrite_table(uncorrected.fact, path, partition_by="price_date")
    dimension = materialize(wh.dimension, spark, "dimension")
    changed = repairs.apply_release_corrections(dimension, path, wh.fact)
    corrected = spark.read.schema(wh.fact.schema).parquet(path)
    sinks.overwrite_table(metrics_of_fact(corrected, dimension), scratch_path(spark, "metrics"))
    return changed


# Scheduled run and streams (they write below the session's checkpoint root)


def daily_refresh_run(spark: SparkSession, root: str, as_of: str = CATALOG_PULL_DATE) -> DataFrame:
    """One scheduled daily refresh into a fresh warehouse folder; returns its report."""
    return run_daily_refresh(spark, read_tables(spark, root, with_docs=True), scratch_path(spark, "warehouse"), as_of)


def stream_feed_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Per-day feed monitor maintained by a streaming query over the landed feed."""
    base = scratch_path(spark, "feed-monitor")
    query = start_feed_monitor(read_table_stream(spark, root, "prices"), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return read_monitor(spark, f"{base}/table")


def stream_land_price_documents(spark: SparkSession, root: str) -> DataFrame:
    """Archive document rows landed by a streaming query, for days the feed lacked."""
    base = scratch_path(spark, "doc-landing")
    queries = start_document_landing(
        read_table_stream(spark, root, "price_docs"),
        read_table(spark, root, "prices"),
        f"{base}/landed",
        f"{base}/quarantine",
        f"{base}/checkpoint",
    )
    for q in queries:
        q.awaitTermination()
    return spark.read.schema(PRICE_ROWS).parquet(f"{base}/landed")


def stream_fact_append(spark: SparkSession, root: str) -> DataFrame:
    """The fact fed by a streaming query over the landed feed with the high-water-mark rule."""
    base = scratch_path(spark, "fact-stream")
    wh = warehouse(spark, root)
    query = start_fact_append(read_table_stream(spark, root, "prices"), wh, f"{base}/fact", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(wh.fact.schema).parquet(f"{base}/fact").select(*FACT_COLUMNS)
