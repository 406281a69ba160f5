"""The declared data-quality checks of every table, and focused check queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import checks as C
from tidemark.operators.checks import ERROR, WARN, Rule, TableChecks, required
from tidemark.plans import analyses
from tidemark.plans.warehouse import MAX_BROADCAST_PRODUCTS, Warehouse
from tidemark.schemas import ACCEPTED_PRINTING_TYPES
from tidemark.session import bounded_broadcast
from tidemark.sources.catalog import flatten_catalog_attributes


def catalog_checks(products: DataFrame, attributes: DataFrame, card_sets: DataFrame) -> list[TableChecks]:
    """The checks declared on a catalog pull, split as it is landed."""
    return [
        TableChecks("products", products, ("productId",), required("productId")),
        TableChecks("product_attributes", attributes, rules=required("productId")),
        TableChecks("card_sets", card_sets, ("groupId",), required("groupId")),
    ]


def source_checks(prices: DataFrame, products: DataFrame, card_sets: DataFrame) -> list[TableChecks]:
    """The seven checks declared on the raw feed and catalog."""
    feed = TableChecks("prices", prices, rules=required("productId", "subTypeName"))
    return [feed, *catalog_checks(products, flatten_catalog_attributes(products), card_sets)]


def raw_source_checks(prices: DataFrame, products: DataFrame, card_sets: DataFrame) -> DataFrame:
    """The outcome of the checks declared on the raw feed and catalog, run before staging.

    For not-null checks the failures are null rows; for unique checks, the
    distinct non-null values occurring more than once. All have error severity.
    """
    return C.summarize(source_checks(prices, products, card_sets)).select("check_name", "failures", "status")


def model_checks(wh: Warehouse) -> list[TableChecks]:
    """The checks declared on the staged, intermediate and mart tables."""
    products, printings, dimension = wh.staged_products, wh.printings, wh.dimension
    key = "card_printing_key"
    known_set = C.relationship(products, "group_id", wh.staged_sets, "set_id")
    known_type = C.accepted_values(printings, "printing_type", ACCEPTED_PRINTING_TYPES)
    fact, metrics = (wh.fact_enriched, wh.metrics_enriched) if wh.write_once else (wh.fact, wh.metrics)

    def dealt_by(rows: DataFrame) -> str | None:
        """Price rows that are stored for their several uses lie dealt by product."""
        return "product_id" if wh.write_once and "product_id" in rows.columns else None

    snapshot_printing = C.relationship_by_series(wh.snapshots, key, printings, key, dealt_by(wh.snapshots))
    fact_printing = C.relationship_by_series(fact, key, dimension, key, dealt_by(fact))
    return [
        TableChecks(
            "stage_prices",
            wh.staged_prices,
            ("product_id", "printing_type", "price_date"),
            required(key, "price_date"),
            dealt_by(wh.staged_prices),
        ),
        TableChecks(
            "stage_products",
            products,
            ("product_id",),
            [
                *required("product_id", "group_id", "is_sealed_product"),
                Rule("group_id", "relationships", ERROR, violations=known_set),
            ],
        ),
        TableChecks(
            "stage_sets",
            wh.staged_sets,
            ("set_id",),
            required("set_id", "set_name") + required("set_published_date", severity=WARN),
        ),
        TableChecks(
            "card_printings",
            printings,
            (key,),
            [
                *required(key, "product_id", "printing_type"),
                *required("set_release_date", severity=WARN),
                Rule("printing_type", "accepted_values", ERROR, violations=known_type),
            ],
        ),
        TableChecks(
            "price_snapshots",
            wh.snapshots,
            (key, "price_date"),
            [
                *required(key, "price_date", "has_market_price"),
                Rule(key, "relationships", ERROR, violations=snapshot_printing, counted="count"),
            ],
            dealt_by(wh.snapshots),
        ),
        TableChecks("printing_dimension", dimension, (key,), required(key, "printing_type")),
        TableChecks(
            "daily_price_fact",
            fact,
            (key, "price_date"),
            [
                *required(key, "price_date", "is_presale"),
                Rule(key, "relationships", ERROR, violations=fact_printing, counted="count"),
                Rule("price_date", "no_date_gaps", ERROR, violations=C.date_gaps(fact)),
            ],
            dealt_by(fact),
        ),
        TableChecks(
            "price_metrics",
            metrics,
            (key, "price_date"),
            [
                *required(key, "price_date"),
                Rule("pct_change_1d", "material_bounds", WARN, failing=analyses.daily_move_out_of_bounds()),
                Rule("pct_change_7d", "material_bounds", WARN, failing=analyses.weekly_move_out_of_bounds()),
            ],
            dealt_by(metrics),
        ),
    ]


def quality_report(wh: Warehouse) -> DataFrame:
    """One row per declared model check: table, check, severity, failures, status."""
    return C.summarize(model_checks(wh))


def null_price_keys(prices: DataFrame) -> DataFrame:
    """Raw price rows missing a product id or printing type; one row per null key column."""
    failed = F.array_compact(
        F.array(
            F.when(F.col("productId").isNull(), F.lit("productId")),
            F.when(F.col("subTypeName").isNull(), F.lit("subTypeName")),
        )
    )
    return prices.where(F.col("productId").isNull() | F.col("subTypeName").isNull()).select(
        F.explode(failed).alias("failed_column"), *prices.columns
    )


def duplicate_price_keys(prices: DataFrame) -> DataFrame:
    """Printing-day keys occurring in more than one raw row, with their distinct rows.

    Identical rows are collapsed by a first aggregation (map-side, so a hot
    group of copies never reaches one task whole), then counted per key.
    """
    keys = ["productId", "subTypeName", "price_date"]
    distinct_rows = prices.groupBy(*prices.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy(*keys)
        .agg(F.sum("_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
        .where(F.col("n_rows") > 1)
    )


def duplicate_product_ids(products: DataFrame) -> DataFrame:
    """Non-null product ids listed more than once in the raw catalog."""
    return (
        products.where(F.col("productId").isNotNull())
        .groupBy("productId")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def orphan_product_sets(wh: Warehouse) -> DataFrame:
    """Staged products whose non-null set is missing from the staged sets."""
    return C.relationship(wh.staged_products, "group_id", wh.staged_sets, "set_id").select(
        "product_id", "group_id", "is_sealed_product"
    )


def uncatalogued_price_products(wh: Warehouse) -> DataFrame:
    """Priced products missing from the catalog, with their volume and date range.

    Price rows are reduced per product and printing type before the anti
    join with the catalog, so the join sees one row per printing.
    """
    per_printing = wh.staged_prices.groupBy("product_id", "printing_type").agg(
        F.count(F.lit(1)).alias("_n"), F.min("price_date").alias("_first"), F.max("price_date").alias("_last")
    )
    catalog = wh.raw.products.select(F.col("productId").alias("product_id")).where(F.col("product_id").isNotNull())
    return (
        per_printing.join(catalog, "product_id", "left_anti")
        .groupBy("product_id")
        .agg(
            F.sum("_n").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_printings"),
            F.min("_first").alias("first_date"),
            F.max("_last").alias("last_date"),
        )
    )


def unknown_printing_types(printings: DataFrame) -> DataFrame:
    """Printing types outside the accepted seven, with their number of printings (error)."""
    return C.accepted_values(printings, "printing_type", ACCEPTED_PRINTING_TYPES).select(
        "printing_type", F.col("count").alias("n_printings")
    )


def printings_without_release_date(printings: DataFrame) -> DataFrame:
    """Printings whose release date is unknown (warn), with the reason."""
    return printings.where(F.col("set_release_date").isNull()).select(
        "card_printing_key",
        "product_id",
        "set_id",
        F.when(F.col("set_id").isNull(), "no_set").otherwise("no_date").alias("reason"),
    )


def release_date_audit(wh: Warehouse, extract_date: str) -> DataFrame:
    """Sets published on the catalog pull day, and whether an override corrects them."""
    overrides = wh.raw.release_overrides.dropDuplicates().select(
        F.col("set_id").cast("long").alias("set_id"),
        F.lit(True).alias("has_override"),
        F.col("set_release_date").alias("override_date"),
        F.col("is_cohort_eligible").alias("override_cohort_eligible"),
    )
    suspect = wh.staged_sets.where(F.col("set_published_date") == F.lit(extract_date).cast("date"))
    return suspect.join(overrides, "set_id", "left").select(
        "set_id",
        "set_name",
        F.coalesce("has_override", F.lit(False)).alias("has_override"),
        "override_date",
        "override_cohort_eligible",
    )


def unreviewed_recent_releases(wh: Warehouse, as_of: str, window_days: int = 30) -> DataFrame:
    """Sets with a published date in the last ``window_days`` before ``as_of`` and no override (warn)."""
    as_of_date = F.lit(as_of).cast("date")
    overrides = wh.raw.release_overrides.select(F.col("set_id").cast("long").alias("set_id")).where(
        F.col("set_id").isNotNull()
    )
    recent = wh.staged_sets.where(
        F.col("set_published_date").between(F.date_sub(as_of_date, window_days), as_of_date)
    )
    return recent.join(overrides, "set_id", "left_anti").select(
        "set_id",
        "set_name",
        "set_published_date",
        F.datediff(as_of_date, F.col("set_published_date")).cast("long").alias("days_before"),
    )


# Build stages that can drop a raw price row, in the order they apply.
DROP_STAGES = [
    "null_key",
    "repeated_row",
    "uncatalogued",
    "sealed",
    "ineligible",
    "presale",
    "no_market_price",
    "kept",
]


def dropped_rows_by_stage(wh: Warehouse) -> DataFrame:
    """Account for every raw price row: the build stage that drops it, or 'kept'.

    Raw rows are reduced to (distinct row, copies) by one map-side-combined
    aggregation. Each distinct keyed row then meets one product-level frame
    (sealed flag, release date, eligibility) and contributes 1 to its
    stage and its surplus copies to 'repeated_row'; one aggregation sums
    the contributions. Every stage is listed, with zero when nothing drops.
    """
    raw = wh.raw.prices
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    keyed = F.col("productId").isNotNull() & F.col("subTypeName").isNotNull()
    rows = copies.select(
        "price_date",
        "marketPrice",
        "_copies",
        keyed.alias("_keyed"),
        F.when(keyed, F.col("productId")).alias("product_id"),
    )
    flags = wh.products.select("product_id", "is_sealed_product", "set_release_date").join(
        wh.single_card_products.select("product_id", "is_analysis_eligible"), "product_id", "left"
    )
    joined = rows.join(bounded_broadcast(flags, MAX_BROADCAST_PRODUCTS), "product_id", "left")
    age = F.datediff("price_date", "set_release_date")
    stage = (
        F.when(~F.col("_keyed"), "null_key")
        .when(F.col("is_sealed_product").isNull(), "uncatalogued")
        .when(F.col("is_sealed_product"), "sealed")
        .when(~F.col("is_analysis_eligible"), "ineligible")
        .when(F.coalesce(age < 0, F.lit(False)), "presale")
        .when(F.col("marketPrice").isNull(), "no_market_price")
        .otherwise("kept")
    )
    n = F.col("_copies")
    contributions = F.array(
        F.struct(stage.alias("stage"), F.when(F.col("_keyed"), F.lit(1)).otherwise(n).cast("long").alias("n")),
        F.struct(F.lit("repeated_row").alias("stage"), F.when(F.col("_keyed"), n - 1).otherwise(0).cast("long").alias("n")),
    )
    counted = joined.select(F.inline(contributions)).groupBy("stage").agg(F.sum("n").alias("n_rows"))
    spark = raw.sparkSession
    stages = spark.range(1).select(F.explode(F.array(*[F.lit(s) for s in DROP_STAGES])).alias("stage"))
    return stages.join(F.broadcast(counted), "stage", "left").select(
        "stage", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )
