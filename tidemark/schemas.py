"""Declared schemas of the raw inputs and of the published tables.

Nothing is inferred: every reader passes one of these, so a day whose
column is entirely null still reads with the right type.
"""

from pyspark.sql import types as T

PRICE_COLUMNS = ["lowPrice", "midPrice", "highPrice", "marketPrice", "directLowPrice"]

# The landed daily feed, one partition per price_date.
PRICES = T.StructType(
    [
        T.StructField("productId", T.LongType()),
        T.StructField("groupId", T.LongType()),
        T.StructField("subTypeName", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS],
        T.StructField("price_date", T.DateType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# Rows produced from price documents, before they are landed.
PRICE_ROWS = T.StructType([f for f in PRICES.fields if f.name != "landed_at"])

ATTRIBUTE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("displayName", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("productId", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("cleanName", T.StringType()),
        T.StructField("imageUrl", T.StringType()),
        T.StructField("categoryId", T.IntegerType()),
        T.StructField("groupId", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("modifiedOn", T.StringType()),
        T.StructField("imageCount", T.IntegerType()),
        T.StructField(
            "presaleInfo",
            T.StructType(
                [
                    T.StructField("isPresale", T.BooleanType()),
                    T.StructField("releasedOn", T.StringType()),
                    T.StructField("note", T.StringType()),
                ]
            ),
        ),
        T.StructField("extendedData", T.ArrayType(ATTRIBUTE)),
    ]
)

CARD_SETS = T.StructType(
    [
        T.StructField("groupId", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("abbreviation", T.StringType()),
        T.StructField("isSupplemental", T.BooleanType()),
        T.StructField("publishedOn", T.StringType()),
        T.StructField("modifiedOn", T.StringType()),
        T.StructField("categoryId", T.IntegerType()),
    ]
)

RARITY_TIERS = T.StructType(
    [
        T.StructField("rarity", T.StringType()),
        T.StructField("card_count", T.IntegerType()),
        T.StructField("rarity_tier", T.StringType()),
        T.StructField("is_analysis_eligible", T.BooleanType()),
    ]
)

RELEASE_OVERRIDES = T.StructType(
    [
        T.StructField("set_id", T.IntegerType()),
        T.StructField("set_release_date", T.DateType()),
        T.StructField("is_cohort_eligible", T.BooleanType()),
        T.StructField("set_name", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("source_url", T.StringType()),
    ]
)

PRICE_DOCS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# One flattened catalog attribute row, as landed for later pivoting.
PRODUCT_ATTRIBUTES = T.StructType(
    [
        T.StructField("productId", T.LongType()),
        T.StructField("attributeName", T.StringType()),
        T.StructField("attributeDisplayName", T.StringType()),
        T.StructField("attributeValue", T.StringType()),
    ]
)

MONEY = T.DecimalType(12, 2)

# The published daily price fact.
FACT_COLUMNS = [
    "card_printing_key",
    "price_date",
    "low_price",
    "mid_price",
    "high_price",
    "market_price",
    "direct_low_price",
    "has_market_price",
    "days_since_set_release",
    "is_set_cohort_eligible",
    "is_presale",
]

METRIC_COLUMNS = [
    "card_printing_key",
    "price_date",
    "market_price",
    "days_since_set_release",
    "is_set_cohort_eligible",
    "prev_day_price",
    "prev_week_price",
    "moving_avg_7d",
    "moving_avg_30d",
    "running_peak_price",
    "observation_number",
    "pct_change_1d",
    "pct_change_7d",
    "pct_below_running_peak",
    "is_move_material",
    "days_since_prev_observation",
    "is_consecutive_day",
]

# The accepted printing types; anything else must fail the build.
ACCEPTED_PRINTING_TYPES = [
    "Normal",
    "Reverse Holofoil",
    "Holofoil",
    "1st Edition",
    "Unlimited",
    "1st Edition Holofoil",
    "Unlimited Holofoil",
]
