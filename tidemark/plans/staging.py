"""Staging: type and rename the raw feeds.

The attribute pivot runs per row with higher-order array functions over
each product's attribute list, so staging the catalog needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import surrogate_key, to_money
from tidemark.session import deal

# Catalog attribute names that become columns, and the columns they become.
PIVOTED_ATTRIBUTES = {
    "Number": "card_number",
    "Rarity": "rarity",
    "CardType": "card_type",
    "Stage": "evolution_stage",
    "HP": "hp",
    "Card Text": "card_text",
}

STAGED_PRICE_COLUMNS = [
    "card_printing_key",
    "price_date",
    "product_id",
    "group_id",
    "printing_type",
    "low_price",
    "mid_price",
    "high_price",
    "market_price",
    "direct_low_price",
]

# Most rows of one product that are brought to one task (a century of days in each of 27 printing types).
MAX_PRODUCT_ROWS = 1_000_000

# Rows that a task can sort in its memory (about 500 MB). Larger feeds are dealt to more tasks.
MAX_TASK_ROWS = 4_000_000


def distinct_price_rows(keyed: DataFrame, max_product_rows: int = MAX_PRODUCT_ROWS) -> DataFrame:
    """Raw price rows with a ``productId``; those identical in every column count once.

    The rows are dealt by product and sorted, which needs no table of all rows in
    memory. Joins with products and windows over printings find them dealt already, and
    neighbouring rows of a series are stored in little space. A feed that repeats rows of a
    product beyond ``max_product_rows`` is combined in each task first, so that
    the copies never meet in one.
    """
    per_product = keyed.groupBy("productId").agg(F.count("*").alias("n"))
    most, rows = per_product.agg(F.max("n"), F.sum("n")).first()
    if (most or 0) > max_product_rows:
        return keyed.dropDuplicates()
    series = ["productId", "subTypeName", "price_date"]
    same = Window.partitionBy(*series, *[c for c in keyed.columns if c not in series]).orderBy("productId")
    dealt = deal(keyed, "productId", at_least=-(-(rows or 0) // MAX_TASK_ROWS)).withColumn("_copy", F.row_number().over(same))
    return dealt.where(F.col("_copy") == 1).drop("_copy")


def keyed_prices(prices: DataFrame) -> DataFrame:
    """Raw price rows that name a printing: those with ``productId`` and ``subTypeName``."""
    return prices.where(F.col("productId").isNotNull() & F.col("subTypeName").isNotNull())


def stage_prices(prices: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """Priced printing-day rows with a surrogate printing key.

    Rows lacking ``productId`` or ``subTypeName`` are dropped, and rows
    identical in every raw column count once. With ``keep_landed_at`` the
    landing time is carried for replaying loads.
    """
    extra = ["landed_at"] if keep_landed_at and "landed_at" in prices.columns else []
    return distinct_price_rows(keyed_prices(prices)).select(
        surrogate_key("productId", "subTypeName").alias("card_printing_key"),
        "price_date",
        F.col("productId").alias("product_id"),
        F.col("groupId").alias("group_id"),
        F.col("subTypeName").alias("printing_type"),
        to_money("lowPrice").alias("low_price"),
        to_money("midPrice").alias("mid_price"),
        to_money("highPrice").alias("high_price"),
        to_money("marketPrice").alias("market_price"),
        to_money("directLowPrice").alias("direct_low_price"),
        *extra,
    )


def attribute_values(attributes: Column, name: str) -> Column:
    """Non-null values of the attributes called exactly ``name``."""
    named = F.filter(attributes, lambda a: (a["name"] == name) & a["value"].isNotNull())
    return F.transform(named, lambda a: a["value"])


def pivot_attribute(attributes: Column, name: str) -> Column:
    """The greatest value (binary string order) of attribute ``name``; null when absent."""
    return F.array_max(attribute_values(attributes, name))


def lenient_int(text: Column) -> Column:
    """Text with surrounding blanks removed, read as a base-10 integer, else null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def stage_products(products: DataFrame) -> DataFrame:
    """One typed row per catalog product, six attributes pivoted into columns.

    When an attribute repeats within a product, the greatest value in binary
    string order wins (``"90"`` beats ``"120"``). A product is sealed when it
    has neither a card number nor a rarity, including when it has no attributes.
    """
    attrs = F.col("extendedData")
    pivoted = {col: pivot_attribute(attrs, name) for name, col in PIVOTED_ATTRIBUTES.items()}
    return products.select(
        F.col("productId").alias("product_id"),
        F.col("groupId").alias("group_id"),
        F.col("name").alias("product_name"),
        F.col("cleanName").alias("product_name_clean"),
        F.col("url").alias("product_url"),
        F.col("imageUrl").alias("image_url"),
        F.col("modifiedOn").try_cast("timestamp_ntz").alias("source_modified_at"),
        pivoted["card_number"].alias("card_number"),
        pivoted["rarity"].alias("rarity"),
        pivoted["card_type"].alias("card_type"),
        pivoted["evolution_stage"].alias("evolution_stage"),
        lenient_int(pivoted["hp"]).alias("hp"),
        pivoted["card_text"].alias("card_text"),
        (pivoted["card_number"].isNull() & pivoted["rarity"].isNull()).alias("is_sealed_product"),
    )


def stage_products_from_attributes(products: DataFrame, attributes: DataFrame) -> DataFrame:
    """``stage_products`` for a catalog landed as a product table and a long attribute table.

    The attribute rows (``productId, attributeName, attributeValue``) are
    pivoted over the six listed names (no discovery pass), keeping the
    greatest value per name, and left-joined to the products so that products
    without attributes stay. Orphan attribute rows are dropped.
    """
    wide = (
        attributes.where(F.col("attributeValue").isNotNull())
        .groupBy("productId")
        .pivot("attributeName", list(PIVOTED_ATTRIBUTES))
        .agg(F.max("attributeValue"))
    )
    for name, col in PIVOTED_ATTRIBUTES.items():
        wide = wide.withColumnRenamed(name, f"_attr_{col}")
    joined = products.join(wide, "productId", "left")
    a = {col: F.col(f"_attr_{col}") for col in PIVOTED_ATTRIBUTES.values()}
    return joined.select(
        F.col("productId").alias("product_id"),
        F.col("groupId").alias("group_id"),
        F.col("name").alias("product_name"),
        F.col("cleanName").alias("product_name_clean"),
        F.col("url").alias("product_url"),
        F.col("imageUrl").alias("image_url"),
        F.col("modifiedOn").try_cast("timestamp_ntz").alias("source_modified_at"),
        a["card_number"].alias("card_number"),
        a["rarity"].alias("rarity"),
        a["card_type"].alias("card_type"),
        a["evolution_stage"].alias("evolution_stage"),
        lenient_int(a["hp"]).alias("hp"),
        a["card_text"].alias("card_text"),
        (a["card_number"].isNull() & a["rarity"].isNull()).alias("is_sealed_product"),
    )


def stage_sets(card_sets: DataFrame) -> DataFrame:
    """One typed row per catalog set; nothing is dropped or repaired."""
    return card_sets.select(
        F.col("groupId").alias("set_id"),
        F.col("name").alias("set_name"),
        F.col("abbreviation").alias("set_abbreviation"),
        F.col("isSupplemental").alias("is_supplemental"),
        F.try_to_date(F.substring("publishedOn", 1, 10), "yyyy-MM-dd").alias("set_published_date"),
        F.col("modifiedOn").try_cast("timestamp_ntz").alias("source_modified_at"),
    )


def attribute_pivot_conflicts(products: DataFrame) -> DataFrame:
    """Products where a pivoted attribute repeats with different non-null values.

    One row per (product, attribute) with ``n_values`` distinct values and the
    ``kept_value`` the pivot keeps. Computed per row; no shuffle.
    """
    attrs = F.col("extendedData")
    per_name = F.array(
        *[
            F.struct(
                F.lit(name).alias("attribute_name"),
                F.array_distinct(attribute_values(attrs, name)).alias("vals"),
            )
            for name in PIVOTED_ATTRIBUTES
        ]
    )
    return (
        products.select(F.col("productId").alias("product_id"), F.inline(per_name))
        .where(F.size("vals") >= 2)
        .select(
            "product_id",
            "attribute_name",
            F.size("vals").cast("long").alias("n_values"),
            F.array_max("vals").alias("kept_value"),
        )
    )
