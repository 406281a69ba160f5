"""The star schema: printings, snapshots, the printing dimension, the fact and metrics.

``Warehouse`` composes the models lazily from the raw tables, so any query
built on it is one Catalyst plan: unused columns are pruned back to the
Parquet scan, and unused windows disappear.

Join strategy. Everything that the price rows take from the catalog (set,
release date, tier, flags) depends on the product alone. They therefore meet one
short row per product, and the feed is scanned once. That side, like the sets,
release overrides and rarity tiers, is broadcast only after a row-count check
(``bounded_broadcast``), which reads the catalog and never the feed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import surrogate_key
from tidemark.operators.series import movement_metrics
from tidemark.plans import staging
from tidemark.schemas import FACT_COLUMNS, METRIC_COLUMNS
from tidemark.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast, materialize, materialize_dealt
from tidemark.sources.tables import RawTables

PRICE_COLUMNS = ["low_price", "mid_price", "high_price", "market_price", "direct_low_price"]

PRINTING_COLUMNS = [
    "card_printing_key",
    "product_id",
    "printing_type",
    "product_name",
    "product_name_clean",
    "product_url",
    "image_url",
    "card_number",
    "rarity",
    "card_type",
    "evolution_stage",
    "hp",
    "is_sealed_product",
    "set_id",
    "set_name",
    "set_abbreviation",
    "is_supplemental",
    "set_release_date",
    "is_set_cohort_eligible",
]

# Largest number of products broadcast to the price rows (about 50 MB of ids and flags).
MAX_BROADCAST_PRODUCTS = 500_000

# Columns the analyses need next to the fact and metric rows.
CARRIED_COLUMNS = ["rarity_tier", "is_analysis_eligible", "set_id", "product_id", "printing_type"]


def observed_printings(staged_prices: DataFrame) -> DataFrame:
    """Every printing seen in the price feed, priced or not.

    The catalog does not list printing types, so printings come from the feed.
    The key is a function of (product, printing type), so the pairs are made
    distinct first (map-side, one row per series and task) and hashed after.
    """
    pairs = staged_prices.select("product_id", "printing_type").distinct()
    return pairs.select(surrogate_key("product_id", "printing_type").alias("card_printing_key"), "product_id", "printing_type")


def catalogued_products(
    staged_products: DataFrame,
    staged_sets: DataFrame,
    release_overrides: DataFrame,
    blank_override_clears_date: bool = False,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """One row per staged product with its catalog attributes, set and release facts.

    The set is the one of the product's ``group_id``; overrides match the
    matched set's id, so an override for an uncatalogued set has no effect.
    The release date is the override's date, else the published date (with
    ``blank_override_clears_date`` a blank override nulls it instead).
    Cohort eligibility is the override's flag, else true.
    """
    sets = staged_sets.select("set_id", "set_name", "set_abbreviation", "is_supplemental", "set_published_date")
    overrides = release_overrides.dropDuplicates().select(
        F.col("set_id").cast("long").alias("override_set_id"),
        F.col("set_release_date").alias("override_date"),
        F.col("is_cohort_eligible").alias("override_cohort_eligible"),
    )
    joined = staged_products.join(
        bounded_broadcast(sets, broadcast_rows), F.col("group_id") == F.col("set_id"), "left"
    ).join(bounded_broadcast(overrides, broadcast_rows), F.col("set_id") == F.col("override_set_id"), "left")
    if blank_override_clears_date:
        release = F.when(F.col("override_set_id").isNotNull(), F.col("override_date")).otherwise(F.col("set_published_date"))
    else:
        release = F.coalesce("override_date", "set_published_date")
    derived = {
        "set_release_date": release,
        "is_set_cohort_eligible": F.coalesce("override_cohort_eligible", F.lit(True)),
    }
    columns = [c for c in PRINTING_COLUMNS if c not in ("card_printing_key", "printing_type")]
    return joined.select(*[derived[c].alias(c) if c in derived else c for c in columns])


def card_printings(staged_prices: DataFrame, products: DataFrame) -> DataFrame:
    """One row per observed printing of a catalogued product."""
    return observed_printings(staged_prices).join(products, "product_id").select(*PRINTING_COLUMNS)


def price_snapshots(staged_prices: DataFrame, products: DataFrame) -> DataFrame:
    """Every staged price row of a catalogued product with release age and flags, sealed goods included."""
    flags = products.select("product_id", "is_sealed_product", "is_set_cohort_eligible", "set_release_date")
    return staged_prices.join(bounded_broadcast(flags, MAX_BROADCAST_PRODUCTS), "product_id").select(
        "card_printing_key",
        "price_date",
        "product_id",
        "printing_type",
        *PRICE_COLUMNS,
        "is_sealed_product",
        "is_set_cohort_eligible",
        F.datediff("price_date", "set_release_date").cast("long").alias("days_since_set_release"),
        F.col("market_price").isNotNull().alias("has_market_price"),
    )


def single_cards(catalogued: DataFrame, rarity_tiers: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The single cards of ``catalogued`` with rarity tier and analysis eligibility.

    Takes products or printings. Rarity matches a tier exactly (case and blanks
    matter); with no match, or a null rarity, the tier is ``unmapped`` and the
    card is ineligible.
    """
    tiers = rarity_tiers.select(
        F.col("rarity").alias("tier_rarity"),
        F.col("rarity_tier").alias("tier"),
        F.col("is_analysis_eligible").alias("tier_eligible"),
    )
    singles = catalogued.where(~F.col("is_sealed_product"))
    return singles.join(
        bounded_broadcast(tiers, broadcast_rows), F.col("rarity") == F.col("tier_rarity"), "left"
    ).select(
        *[c for c in catalogued.columns if c != "is_sealed_product"],
        F.coalesce("tier", F.lit("unmapped")).alias("rarity_tier"),
        F.coalesce("tier_eligible", F.lit(False)).alias("is_analysis_eligible"),
    )


def fact_rows(staged_prices: DataFrame, singles: DataFrame) -> DataFrame:
    """Daily fact rows of single cards, with the tier columns carried.

    ``singles`` holds the single-card products. One join with them replaces the
    snapshot join followed by a restriction to the printing dimension: a printing
    is in the dimension exactly when its product is a catalogued single card.

    The product side is broadcast once its row count is proven below
    ``MAX_BROADCAST_PRODUCTS``; otherwise both sides shuffle on the product. The
    hint also keeps the planner from broadcasting the price rows themselves on a
    low estimate.
    """
    attrs = singles.select(
        "product_id", "set_release_date", "is_set_cohort_eligible", "rarity_tier", "is_analysis_eligible", "set_id"
    )
    age = F.datediff("price_date", "set_release_date").cast("long")
    return staged_prices.join(bounded_broadcast(attrs, MAX_BROADCAST_PRODUCTS), "product_id").select(
        "card_printing_key",
        "price_date",
        *PRICE_COLUMNS,
        F.col("market_price").isNotNull().alias("has_market_price"),
        age.alias("days_since_set_release"),
        "is_set_cohort_eligible",
        F.coalesce(age < 0, F.lit(False)).alias("is_presale"),
        *CARRIED_COLUMNS,
        *[c for c in ("landed_at",) if c in staged_prices.columns],
    )


def metric_population(fact: DataFrame) -> DataFrame:
    """Fact rows the metrics are built on: eligible, not presale, priced.

    The filter runs before the windows, so a null price makes a gap.
    """
    return fact.where(F.col("is_analysis_eligible") & ~F.col("is_presale") & F.col("market_price").isNotNull())


def metrics_of_fact(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """The metrics table from a stored fact and the printing dimension."""
    eligible = bounded_broadcast(dimension.select("card_printing_key", "is_analysis_eligible"), MAX_BROADCAST_PRODUCTS)
    return movement_metrics(metric_population(fact.join(eligible, "card_printing_key"))).select(*METRIC_COLUMNS)


@dataclass
class Warehouse:
    """The models of one build, composed lazily from the raw tables."""

    raw: RawTables
    blank_override_clears_date: bool = False
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS
    write_once: bool = False

    def _kept(self, df: DataFrame, name: str, dealt_by: str | None = None) -> DataFrame:
        """With ``write_once``, write ``df`` below the checkpoint root and read it back.

        Jobs that consume a model several times (the check suite, parity)
        then compute it once; the written copy also cuts the lineage. Rows ``dealt_by`` a
        column stay so, and need not be shuffled for each consumer.
        """
        if not self.write_once:
            return df
        return materialize_dealt(df, df.sparkSession, name, dealt_by) if dealt_by else materialize(df, df.sparkSession, name)

    @cached_property
    def staged_with_landing(self) -> DataFrame:
        """Staged price rows, plus ``landed_at`` when the feed has it."""
        return self._kept(staging.stage_prices(self.raw.prices, keep_landed_at=True), "staged-prices", "product_id")

    @cached_property
    def staged_prices(self) -> DataFrame:
        return self.staged_with_landing.select(*staging.STAGED_PRICE_COLUMNS)

    @cached_property
    def staged_products(self) -> DataFrame:
        if self.raw.product_attributes is not None:
            return staging.stage_products_from_attributes(self.raw.products, self.raw.product_attributes)
        return staging.stage_products(self.raw.products)

    @cached_property
    def staged_sets(self) -> DataFrame:
        return staging.stage_sets(self.raw.card_sets)

    @cached_property
    def products(self) -> DataFrame:
        """Products with their set and release facts."""
        return catalogued_products(
            self.staged_products,
            self.staged_sets,
            self.raw.release_overrides,
            self.blank_override_clears_date,
            self.broadcast_rows,
        )

    @cached_property
    def single_card_products(self) -> DataFrame:
        """Products that are single cards, with rarity tier and analysis eligibility."""
        return single_cards(self.products, self.raw.rarity_tiers, self.broadcast_rows)

    @cached_property
    def printings(self) -> DataFrame:
        # Copies of a row change nothing here, so the raw rows need not meet to remove them.
        pairs = staging.keyed_prices(self.raw.prices).select(F.col("productId").alias("product_id"), F.col("subTypeName").alias("printing_type"))
        return self._kept(card_printings(pairs, self.products), "card-printings")

    @cached_property
    def snapshots(self) -> DataFrame:
        return price_snapshots(self.staged_prices, self.products)

    @cached_property
    def dimension(self) -> DataFrame:
        """The single-card printings with rarity tier and analysis eligibility."""
        return single_cards(self.printings, self.raw.rarity_tiers, self.broadcast_rows)

    @cached_property
    def fact_enriched(self) -> DataFrame:
        """Fact rows plus tier, eligibility, set, product and printing type."""
        return self._kept(fact_rows(self.staged_with_landing, self.single_card_products), "fact", "product_id")

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_enriched.select(*FACT_COLUMNS)

    @cached_property
    def metrics_enriched(self) -> DataFrame:
        """Metric rows plus the carried dimension columns.

        Series are told apart by the columns that their key is made of: staged rows are
        dealt by product, so the window needs no further shuffle.
        """
        return movement_metrics(metric_population(self.fact_enriched), key=["product_id", "printing_type"])

    @cached_property
    def metrics(self) -> DataFrame:
        return self.metrics_enriched.select(*METRIC_COLUMNS)

    def register_views(self) -> list[str]:
        """Register every model as a temporary view for ad-hoc ``spark.sql`` queries.

        Views are lazy: a query reads only what it selects.
        """
        views = {
            "stg_prices": self.staged_prices,
            "stg_products": self.staged_products,
            "stg_sets": self.staged_sets,
            "card_printings": self.printings,
            "price_snapshots": self.snapshots,
            "dim_card_printing": self.dimension,
            "fct_card_price_daily": self.fact,
            "fct_price_metrics": self.metrics,
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)

    def with_prices(self, prices: DataFrame) -> "Warehouse":
        """The same catalog and lookups over another price feed."""
        return replace(self, raw=replace(self.raw, prices=prices))

    def with_overrides(self, release_overrides: DataFrame) -> "Warehouse":
        """The same feed and catalog with other corrections of release dates."""
        return replace(self, raw=replace(self.raw, release_overrides=release_overrides))

    def with_models(self, **models: DataFrame) -> "Warehouse":
        """The same warehouse with some models given, by attribute name; later models build on them."""
        given = replace(self)
        vars(given).update(models)
        return given
