"""Reference SQL (DuckDB dialect) for the warehouse models and analyses.

Written independently of the DataFrame code, over the raw tables registered
as views under their own names, and used by the tests to check the Spark
results. ``WAREHOUSE_CTES`` defines every model; each query constant adds
its final SELECT. Medians are taken over integer cents and percent changes
are computed in exact integer arithmetic (rounded half away from zero).
"""



def _pct(a: str, b: str) -> str:
    """Exact percent change of integer cents ``a`` over ``b``, rounded half away from zero to 4 places."""
    return (
        f"CASE WHEN ({b}) IS NULL OR ({b}) = 0 OR ({a}) IS NULL THEN NULL "
        f"ELSE CAST(sign(({a}) - ({b})) * sign({b}) * ((2000000 * abs(({a}) - ({b})) + abs({b})) // (2 * abs({b}))) AS DOUBLE) / 10000 END"
    )


WAREHOUSE_CTES = r"""
WITH raw_keyed AS (
    SELECT DISTINCT * FROM prices WHERE productId IS NOT NULL AND subTypeName IS NOT NULL
),
stage_prices AS (
    SELECT md5(CAST(productId AS VARCHAR) || '-' || subTypeName) AS card_printing_key,
           price_date,
           productId AS product_id,
           groupId AS group_id,
           subTypeName AS printing_type,
           CAST(lowPrice AS DECIMAL(12,2)) AS low_price,
           CAST(midPrice AS DECIMAL(12,2)) AS mid_price,
           CAST(highPrice AS DECIMAL(12,2)) AS high_price,
           CAST(marketPrice AS DECIMAL(12,2)) AS market_price,
           CAST(directLowPrice AS DECIMAL(12,2)) AS direct_low_price
    FROM raw_keyed
),
product_attrs AS (
    SELECT productId, groupId, name, cleanName, url, imageUrl, modifiedOn,
           list_max(list_transform(list_filter(extendedData, lambda a: a.name = 'Number' AND a.value IS NOT NULL), lambda a: a.value)) AS card_number,
           list_max(list_transform(list_filter(extendedData, lambda a: a.name = 'Rarity' AND a.value IS NOT NULL), lambda a: a.value)) AS rarity,
           list_max(list_transform(list_filter(extendedData, lambda a: a.name = 'CardType' AND a.value IS NOT NULL), lambda a: a.value)) AS card_type,
           list_max(list_transform(list_filter(extendedData, lambda a: a.name = 'Stage' AND a.value IS NOT NULL), lambda a: a.value)) AS evolution_stage,
           list_max(list_transform(list_filter(extendedData, lambda a: a.name = 'HP' AND a.value IS NOT NULL), lambda a: a.value)) AS hp_text,
           list_max(list_transform(list_filter(extendedData, lambda a: a.name = 'Card Text' AND a.value IS NOT NULL), lambda a: a.value)) AS card_text
    FROM products
),
stage_products AS (
    SELECT productId AS product_id, groupId AS group_id, name AS product_name, cleanName AS product_name_clean,
           url AS product_url, imageUrl AS image_url, TRY_CAST(modifiedOn AS TIMESTAMP) AS source_modified_at,
           card_number, rarity, card_type, evolution_stage,
           CASE WHEN regexp_matches(trim(hp_text), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(hp_text) AS INTEGER) END AS hp,
           card_text,
           (card_number IS NULL AND rarity IS NULL) AS is_sealed_product
    FROM product_attrs
),
stage_sets AS (
    SELECT groupId AS set_id, name AS set_name, abbreviation AS set_abbreviation, isSupplemental AS is_supplemental,
           TRY_CAST(substr(publishedOn, 1, 10) AS DATE) AS set_published_date,
           TRY_CAST(modifiedOn AS TIMESTAMP) AS source_modified_at
    FROM card_sets
),
observed AS (
    SELECT DISTINCT card_printing_key, product_id, printing_type FROM stage_prices
),
overrides AS (
    SELECT DISTINCT CAST(set_id AS BIGINT) AS set_id, set_release_date, is_cohort_eligible FROM (SELECT DISTINCT * FROM release_overrides)
),
card_printings AS (
    SELECT o.card_printing_key, o.product_id, o.printing_type,
           p.product_name, p.product_name_clean, p.product_url, p.image_url, p.card_number, p.rarity,
           p.card_type, p.evolution_stage, p.hp, p.is_sealed_product,
           s.set_id, s.set_name, s.set_abbreviation, s.is_supplemental,
           COALESCE(ov.set_release_date, s.set_published_date) AS set_release_date,
           COALESCE(ov.is_cohort_eligible, TRUE) AS is_set_cohort_eligible
    FROM observed o
    JOIN stage_products p ON p.product_id = o.product_id
    LEFT JOIN stage_sets s ON s.set_id = p.group_id
    LEFT JOIN overrides ov ON ov.set_id = s.set_id
),
price_snapshots AS (
    SELECT sp.card_printing_key, sp.price_date, sp.product_id, sp.printing_type,
           sp.low_price, sp.mid_price, sp.high_price, sp.market_price, sp.direct_low_price,
           cp.is_sealed_product, cp.is_set_cohort_eligible,
           CAST(sp.price_date - cp.set_release_date AS BIGINT) AS days_since_set_release,
           sp.market_price IS NOT NULL AS has_market_price
    FROM stage_prices sp JOIN card_printings cp ON cp.card_printing_key = sp.card_printing_key
),
printing_dimension AS (
    SELECT cp.card_printing_key, cp.product_id, cp.printing_type, cp.product_name, cp.product_name_clean,
           cp.product_url, cp.image_url, cp.card_number, cp.rarity, cp.card_type, cp.evolution_stage, cp.hp,
           cp.set_id, cp.set_name, cp.set_abbreviation, cp.is_supplemental, cp.set_release_date,
           cp.is_set_cohort_eligible,
           COALESCE(t.rarity_tier, 'unmapped') AS rarity_tier,
           COALESCE(t.is_analysis_eligible, FALSE) AS is_analysis_eligible
    FROM card_printings cp LEFT JOIN rarity_tiers t ON t.rarity = cp.rarity
    WHERE NOT cp.is_sealed_product
),
fact AS (
    SELECT s.card_printing_key, s.price_date, s.low_price, s.mid_price, s.high_price, s.market_price,
           s.direct_low_price, s.has_market_price, s.days_since_set_release, s.is_set_cohort_eligible,
           COALESCE(s.days_since_set_release < 0, FALSE) AS is_presale
    FROM price_snapshots s
    WHERE s.card_printing_key IN (SELECT card_printing_key FROM printing_dimension)
),
metric_base AS (
    SELECT f.*, CAST(f.market_price * 100 AS BIGINT) AS p_cents,
           lag(f.market_price) OVER w AS prev_day_price,
           lag(f.market_price, 7) OVER w AS prev_week_price,
           lag(f.price_date) OVER w AS prev_date,
           lag(f.price_date, 7) OVER w AS week_date,
           CAST(sum(f.market_price) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE)
               / count(f.market_price) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg_7d,
           CAST(sum(f.market_price) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS DOUBLE)
               / count(f.market_price) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS moving_avg_30d,
           max(f.market_price) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_peak_price,
           CAST(row_number() OVER w AS BIGINT) AS observation_number
    FROM fact f
    WHERE f.card_printing_key IN (SELECT card_printing_key FROM printing_dimension WHERE is_analysis_eligible)
      AND NOT f.is_presale AND f.market_price IS NOT NULL
    WINDOW w AS (PARTITION BY f.card_printing_key ORDER BY f.price_date)
),
metrics AS (
    SELECT card_printing_key, price_date, market_price, days_since_set_release, is_set_cohort_eligible,
           prev_day_price, prev_week_price, moving_avg_7d, moving_avg_30d, running_peak_price, observation_number,
           CASE WHEN price_date - prev_date = 1 THEN PCT_1D END AS pct_change_1d,
           CASE WHEN price_date - week_date = 7 THEN PCT_7D END AS pct_change_7d,
           PCT_PEAK AS pct_below_running_peak,
           COALESCE(prev_day_price >= 1, FALSE) AS is_move_material,
           CAST(price_date - prev_date AS BIGINT) AS days_since_prev_observation,
           COALESCE(price_date - prev_date = 1, FALSE) AS is_consecutive_day
    FROM metric_base
),
metrics_tiered AS (
    SELECT m.*, d.rarity_tier FROM metrics m JOIN printing_dimension d USING (card_printing_key)
),
decay_cells AS (
    SELECT rarity_tier,
           CASE WHEN days_since_set_release BETWEEN 0 AND 29 THEN '0-29'
                WHEN days_since_set_release BETWEEN 30 AND 89 THEN '30-89'
                WHEN days_since_set_release BETWEEN 90 AND 179 THEN '90-179'
                WHEN days_since_set_release BETWEEN 180 AND 364 THEN '180-364' END AS age_bucket,
           market_price
    FROM metrics_tiered WHERE is_set_cohort_eligible
)
"""
WAREHOUSE_CTES = (
    WAREHOUSE_CTES.replace("PCT_1D", _pct("p_cents", "CAST(prev_day_price * 100 AS BIGINT)"))
    .replace("PCT_7D", _pct("p_cents", "CAST(prev_week_price * 100 AS BIGINT)"))
    .replace("PCT_PEAK", _pct("p_cents", "CAST(running_peak_price * 100 AS BIGINT)"))
)

STAGE_PRICES_SQL = WAREHOUSE_CTES + "SELECT * FROM stage_prices"
STAGE_PRODUCTS_SQL = WAREHOUSE_CTES + "SELECT * FROM stage_products"
STAGE_SETS_SQL = WAREHOUSE_CTES + "SELECT * FROM stage_sets"
OBSERVED_PRINTINGS_SQL = WAREHOUSE_CTES + "SELECT * FROM observed"
CARD_PRINTINGS_SQL = WAREHOUSE_CTES + "SELECT * FROM card_printings"
PRICE_SNAPSHOTS_SQL = WAREHOUSE_CTES + "SELECT * FROM price_snapshots"
PRINTING_DIMENSION_SQL = WAREHOUSE_CTES + "SELECT * FROM printing_dimension"
DAILY_PRICE_FACT_SQL = WAREHOUSE_CTES + "SELECT * FROM fact"
PRICE_METRICS_SQL = WAREHOUSE_CTES + "SELECT * FROM metrics"

RELEASE_DECAY_INDEX_SQL = WAREHOUSE_CTES + r"""
, cells AS (
    SELECT rarity_tier, age_bucket, count(*) AS n_rows,
           median(CAST(market_price * 100 AS BIGINT)) / 100.0 AS median_price
    FROM decay_cells WHERE age_bucket IS NOT NULL GROUP BY 1, 2
), based AS (
    SELECT c.*,
           max(CASE WHEN age_bucket = '0-29' THEN median_price END) OVER (PARTITION BY rarity_tier) AS base,
           max(CASE WHEN age_bucket = '180-364' THEN median_price END) OVER (PARTITION BY rarity_tier) AS last
    FROM cells c
)
SELECT rarity_tier, age_bucket, n_rows, median_price,
       100.0 * median_price / base AS index_value,
       100.0 * (last / base - 1) AS change_pct
FROM based
"""

DAILY_PRICE_PROFILE_SQL = WAREHOUSE_CTES + r"""
SELECT price_date, count(*) AS n_rows, count(market_price) AS n_priced,
       CAST(sum(market_price) AS DOUBLE) / nullif(count(market_price), 0) AS mean_market_price,
       median(CAST(market_price * 100 AS BIGINT)) / 100.0 AS median_market_price
FROM fact GROUP BY price_date
"""

PRICE_COVERAGE_BY_TIER_SQL = WAREHOUSE_CTES + r"""
SELECT d.rarity_tier, count(*) AS n_rows, count(*) FILTER (WHERE f.has_market_price) AS n_priced,
       100.0 * count(*) FILTER (WHERE f.has_market_price) / count(*) AS coverage_pct
FROM fact f JOIN printing_dimension d USING (card_printing_key) GROUP BY 1
"""

FEED_DATE_GAPS_SQL = WAREHOUSE_CTES + r"""
, days AS (SELECT DISTINCT price_date FROM fact),
steps AS (SELECT lag(price_date) OVER (ORDER BY price_date) AS prev_date, price_date FROM days)
SELECT prev_date, price_date, CAST(price_date - prev_date AS BIGINT) AS gap_days
FROM steps WHERE price_date - prev_date > 1
"""

MONTHLY_COMPLETENESS_SQL = WAREHOUSE_CTES + r"""
, days AS (SELECT DISTINCT price_date FROM fact)
SELECT CAST(date_trunc('month', price_date) AS DATE) AS month, count(*) AS days_present,
       CAST(day(last_day(min(price_date))) AS INTEGER) AS days_in_month,
       100.0 * count(*) / day(last_day(min(price_date))) AS completeness_pct
FROM days GROUP BY 1
"""

EXTREME_MOVE_RATES_SQL = WAREHOUSE_CTES + r"""
SELECT CASE WHEN prev_day_price < 0.5 THEN 'under_0.50' WHEN prev_day_price < 1 THEN '0.50_to_1'
            WHEN prev_day_price < 5 THEN '1_to_5' ELSE '5_and_above' END AS price_band,
       count(*) AS n_changes,
       count(*) FILTER (WHERE abs(pct_change_1d) > 1000) AS n_extreme,
       100000.0 * count(*) FILTER (WHERE abs(pct_change_1d) > 1000) / count(*) AS rate_per_100k
FROM metrics WHERE pct_change_1d IS NOT NULL GROUP BY 1
"""

DAILY_MOVE_BOUND_VIOLATIONS_SQL = WAREHOUSE_CTES + r"""
SELECT card_printing_key, price_date, prev_day_price, market_price, pct_change_1d
FROM metrics
WHERE prev_day_price >= 1 AND pct_change_1d IS NOT NULL AND (pct_change_1d < -99 OR pct_change_1d > 1000)
"""

BUCKET_POPULATION_SQL = WAREHOUSE_CTES + r"""
SELECT rarity_tier,
       CASE WHEN days_since_set_release <= 29 THEN '0-29' WHEN days_since_set_release <= 89 THEN '30-89'
            WHEN days_since_set_release <= 179 THEN '90-179' WHEN days_since_set_release <= 364 THEN '180-364'
            ELSE '365+' END AS age_bucket,
       count(DISTINCT card_printing_key) AS n_printings, count(*) AS n_rows
FROM metrics_tiered WHERE is_set_cohort_eligible AND days_since_set_release >= 0 GROUP BY 1, 2
"""

CONTINUITY_BREAKDOWN_SQL = WAREHOUSE_CTES + r"""
, days AS (SELECT DISTINCT price_date FROM fact),
steps AS (SELECT lag(price_date) OVER (ORDER BY price_date) AS prev_date, price_date FROM days),
gaps AS (SELECT prev_date, price_date FROM steps WHERE price_date - prev_date > 1)
SELECT CASE WHEN m.observation_number = 1 THEN 'first'
            WHEN m.days_since_prev_observation = 1 THEN 'consecutive'
            WHEN EXISTS (SELECT 1 FROM gaps g
                         WHERE m.price_date - CAST(m.days_since_prev_observation AS INTEGER) <= g.prev_date
                           AND m.price_date >= g.price_date) THEN 'feed_seam'
            ELSE 'true_gap' END AS continuity,
       count(*) AS n_rows
FROM metrics m GROUP BY 1
"""

PREMIUM_CARDS = r"""
, pairs AS (
    SELECT d.rarity_tier, d.set_id, d.product_id, m.price_date,
           max(CASE WHEN d.printing_type = 'Reverse Holofoil' THEN m.market_price END) AS top_price,
           max(CASE WHEN d.printing_type = 'Normal' THEN m.market_price END) AS base_price
    FROM metrics m JOIN printing_dimension d USING (card_printing_key)
    WHERE d.printing_type IN ('Reverse Holofoil', 'Normal')
    GROUP BY 1, 2, 3, 4
), cards AS (
    SELECT rarity_tier, set_id, product_id, median(CAST(top_price AS DOUBLE) / CAST(base_price AS DOUBLE)) AS card_ratio
    FROM pairs WHERE top_price IS NOT NULL AND base_price > 0 GROUP BY 1, 2, 3
)
"""

PRINTING_PREMIUM_SQL = WAREHOUSE_CTES + PREMIUM_CARDS + r"""
SELECT rarity_tier, count(*) AS n_cards, median(card_ratio) AS median_ratio
FROM cards GROUP BY 1 HAVING count(*) >= 3
"""

PREMIUM_BY_SET_SQL = WAREHOUSE_CTES + PREMIUM_CARDS + r"""
SELECT set_id, count(*) AS n_cards, median(card_ratio) AS median_ratio
FROM cards GROUP BY 1 HAVING count(*) >= 3
"""

COHORT_RELEASE_DECAY_SQL = WAREHOUSE_CTES + r"""
, rows AS (
    SELECT m.card_printing_key, m.rarity_tier, m.market_price,
           CASE WHEN days_since_set_release BETWEEN 0 AND 29 THEN '0-29'
                WHEN days_since_set_release BETWEEN 30 AND 89 THEN '30-89'
                WHEN days_since_set_release BETWEEN 90 AND 179 THEN '90-179'
                WHEN days_since_set_release BETWEEN 180 AND 364 THEN '180-364' END AS age_bucket
    FROM metrics_tiered m WHERE is_set_cohort_eligible
), full_cohort AS (
    SELECT card_printing_key FROM rows WHERE age_bucket IS NOT NULL
    GROUP BY 1 HAVING count(DISTINCT age_bucket) = 4
), cells AS (
    SELECT rarity_tier, age_bucket, count(DISTINCT card_printing_key) AS n_printings, count(*) AS n_rows,
           median(CAST(market_price * 100 AS BIGINT)) / 100.0 AS median_price
    FROM rows WHERE age_bucket IS NOT NULL AND card_printing_key IN (SELECT card_printing_key FROM full_cohort)
    GROUP BY 1, 2
)
SELECT rarity_tier, age_bucket, n_printings, n_rows, median_price,
       100.0 * median_price / max(CASE WHEN age_bucket = '0-29' THEN median_price END) OVER (PARTITION BY rarity_tier) AS index_value
FROM cells
"""

SEALED_VS_SINGLE_DECAY_SQL = WAREHOUSE_CTES + r"""
, cells AS (
    SELECT CASE WHEN is_sealed_product THEN 'sealed' ELSE 'single' END AS product_kind,
           CASE WHEN days_since_set_release BETWEEN 0 AND 29 THEN '0-29'
                WHEN days_since_set_release BETWEEN 30 AND 89 THEN '30-89'
                WHEN days_since_set_release BETWEEN 90 AND 179 THEN '90-179'
                WHEN days_since_set_release BETWEEN 180 AND 364 THEN '180-364' END AS age_bucket,
           market_price
    FROM price_snapshots WHERE has_market_price AND is_set_cohort_eligible
), agg AS (
    SELECT product_kind, age_bucket, count(*) AS n_rows, median(CAST(market_price * 100 AS BIGINT)) / 100.0 AS median_price
    FROM cells WHERE age_bucket IS NOT NULL GROUP BY 1, 2
)
SELECT product_kind, age_bucket, n_rows, median_price,
       100.0 * median_price / max(CASE WHEN age_bucket = '0-29' THEN median_price END) OVER (PARTITION BY product_kind) AS index_value
FROM agg
"""

DISTANCE_FROM_ALL_TIME_HIGH_SQL = WAREHOUSE_CTES + r"""
, per AS (
    SELECT card_printing_key, max(price_date) AS latest_date, arg_max(market_price, price_date) AS latest_price,
           max(market_price) AS high_price
    FROM metrics GROUP BY 1
)
SELECT p.card_printing_key, p.latest_date, p.latest_price, p.high_price,
       (SELECT min(m.price_date) FROM metrics m WHERE m.card_printing_key = p.card_printing_key AND m.market_price = p.high_price) AS high_date,
       PCT_HIGH AS pct_below_high
FROM per p
""".replace("PCT_HIGH", _pct("CAST(p.latest_price * 100 AS BIGINT)", "CAST(p.high_price * 100 AS BIGINT)"))

TOP_DAILY_MOVERS_SQL = WAREHOUSE_CTES + r"""
, ranked AS (
    SELECT price_date, CAST(row_number() OVER (PARTITION BY price_date ORDER BY pct_change_1d DESC, card_printing_key) AS INTEGER) AS rank,
           card_printing_key, prev_day_price, market_price, pct_change_1d
    FROM metrics WHERE is_move_material AND pct_change_1d IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 5
"""

SERIES_GAP_PROFILE_SQL = WAREHOUSE_CTES + r"""
, steps AS (
    SELECT card_printing_key, price_date, has_market_price,
           price_date - lag(price_date) OVER (PARTITION BY card_printing_key ORDER BY price_date) AS step
    FROM fact
)
SELECT card_printing_key, count(*) AS n_rows, count(*) FILTER (WHERE has_market_price) AS n_priced,
       min(price_date) AS first_date, max(price_date) AS last_date,
       CAST(max(price_date) - min(price_date) + 1 AS BIGINT) AS span_days,
       count(*) FILTER (WHERE step > 1) AS n_gaps, CAST(max(step) AS BIGINT) AS longest_gap_days
FROM steps GROUP BY 1
"""

TIER_DAILY_MEDIAN_SERIES_SQL = WAREHOUSE_CTES + r"""
SELECT rarity_tier, price_date, count(*) AS n_rows, median(CAST(market_price * 100 AS BIGINT)) / 100.0 AS median_price
FROM metrics_tiered GROUP BY 1, 2
"""

RARITY_COUNTS_SQL = WAREHOUSE_CTES + r"""
SELECT rarity, rarity_tier, count(*) AS n_printings FROM printing_dimension GROUP BY 1, 2
"""

UNMAPPED_RARITIES_SQL = WAREHOUSE_CTES + r"""
SELECT d.rarity, count(DISTINCT d.card_printing_key) AS n_printings,
       count(f.card_printing_key) AS n_price_rows
FROM printing_dimension d LEFT JOIN fact f USING (card_printing_key)
WHERE d.rarity_tier = 'unmapped' GROUP BY 1
"""

PRINTING_TYPE_COUNTS_SQL = WAREHOUSE_CTES + r"""
SELECT printing_type, count(*) AS n_printings,
       (SELECT count(*) FROM price_snapshots s WHERE s.printing_type = c.printing_type) AS n_price_rows
FROM card_printings c GROUP BY 1
"""

EXCLUSION_RATES_SQL = WAREHOUSE_CTES + r"""
SELECT (SELECT 100.0 * count(*) FILTER (WHERE is_presale) / count(*) FROM fact) AS presale_pct,
       (SELECT 100.0 * count(*) FILTER (WHERE pct_change_1d IS NULL) / count(*) FROM metrics) AS null_change_1d_pct,
       (SELECT 100.0 * count(*) FILTER (WHERE pct_change_7d IS NULL) / count(*) FROM metrics) AS null_change_7d_pct
"""

ELIGIBLE_RELEASE_RANGE_SQL = WAREHOUSE_CTES + r"""
, sets AS (SELECT DISTINCT set_id, set_release_date FROM card_printings WHERE set_id IS NOT NULL AND is_set_cohort_eligible)
SELECT count(DISTINCT set_id) AS n_sets, min(set_release_date) AS earliest_release, max(set_release_date) AS latest_release,
       count(DISTINCT set_id) FILTER (WHERE set_release_date IS NULL) AS n_sets_without_date
FROM sets
"""

OUTLIERS_BY_DIRECTION_SQL = WAREHOUSE_CTES + r"""
SELECT CASE WHEN pct_change_1d > 1000 THEN 'up' ELSE 'down' END AS direction, count(*) AS n_moves,
       CAST(sum(prev_day_price) AS DOUBLE) / count(*) AS mean_prev_price
FROM metrics
WHERE prev_day_price >= 1 AND pct_change_1d IS NOT NULL AND (pct_change_1d < -99 OR pct_change_1d > 1000)
GROUP BY 1
"""

OUTLIERS_BY_DATE_SQL = WAREHOUSE_CTES + r"""
, per_day AS (
    SELECT price_date, count(*) AS n_violations FROM metrics
    WHERE prev_day_price >= 1 AND pct_change_1d IS NOT NULL AND (pct_change_1d < -99 OR pct_change_1d > 1000)
    GROUP BY 1
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY n_violations DESC, price_date) AS INTEGER) AS rank, price_date, n_violations FROM per_day
)
SELECT * FROM ranked WHERE rank <= 10
"""

WEEKLY_MOVE_BOUND_VIOLATIONS_SQL = WAREHOUSE_CTES + r"""
SELECT card_printing_key, price_date, prev_week_price, market_price, pct_change_7d
FROM metrics
WHERE prev_week_price >= 1 AND pct_change_7d IS NOT NULL AND (pct_change_7d < -99 OR pct_change_7d > 2000)
"""

UNCATALOGUED_PRICE_PRODUCTS_SQL = WAREHOUSE_CTES + r"""
SELECT product_id, count(*) AS n_rows, count(DISTINCT printing_type) AS n_printings,
       min(price_date) AS first_date, max(price_date) AS last_date
FROM stage_prices WHERE product_id NOT IN (SELECT productId FROM products WHERE productId IS NOT NULL)
GROUP BY 1
"""

ORPHAN_PRODUCT_SETS_SQL = WAREHOUSE_CTES + r"""
SELECT product_id, group_id, is_sealed_product FROM stage_products
WHERE group_id IS NOT NULL AND group_id NOT IN (SELECT set_id FROM stage_sets WHERE set_id IS NOT NULL)
"""

UNKNOWN_PRINTING_TYPES_SQL = WAREHOUSE_CTES + r"""
SELECT printing_type, count(*) AS n_printings FROM card_printings
WHERE printing_type IS NOT NULL AND printing_type NOT IN
      ('Normal', 'Reverse Holofoil', 'Holofoil', '1st Edition', 'Unlimited', '1st Edition Holofoil', 'Unlimited Holofoil')
GROUP BY 1
"""

PRINTINGS_WITHOUT_RELEASE_DATE_SQL = WAREHOUSE_CTES + r"""
SELECT card_printing_key, product_id, set_id, CASE WHEN set_id IS NULL THEN 'no_set' ELSE 'no_date' END AS reason
FROM card_printings WHERE set_release_date IS NULL
"""

DUPLICATE_PRICE_KEYS_SQL = r"""
SELECT productId, subTypeName, price_date, count(*) AS n_rows,
       count(DISTINCT (productId, groupId, subTypeName, lowPrice, midPrice, highPrice, marketPrice, directLowPrice, price_date, landed_at)) AS n_distinct_rows
FROM prices GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

LATE_LANDED_DAYS_SQL = r"""
, firsts AS (SELECT price_date, min(landed_at) AS first_landed_at, count(*) AS n_rows FROM prices GROUP BY 1)
SELECT f.price_date, f.first_landed_at,
       (SELECT max(p.price_date) FROM prices p WHERE p.landed_at < f.first_landed_at) AS mark_date, f.n_rows
FROM firsts f
""".replace(", firsts AS", "WITH firsts AS", 1)

LATE_LANDED_DAYS_SQL = "SELECT * FROM (" + LATE_LANDED_DAYS_SQL + ") WHERE mark_date >= price_date"

REPLAY_DAILY_INCREMENTS_SQL = WAREHOUSE_CTES.replace(
    "SELECT DISTINCT * FROM prices WHERE",
    "SELECT DISTINCT * FROM prices WHERE",
) + r"""
, fact_landed AS (
    SELECT f.*, CAST(r.landed_at AS DATE) AS landing_day
    FROM fact f JOIN (SELECT DISTINCT md5(CAST(productId AS VARCHAR) || '-' || subTypeName) AS card_printing_key,
                                      price_date, landed_at FROM raw_keyed) r
      USING (card_printing_key, price_date)
), per_day AS (SELECT landing_day, max(price_date) AS day_max FROM fact_landed GROUP BY 1),
marks AS (
    SELECT landing_day, max(day_max) OVER (ORDER BY landing_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM per_day
)
SELECT card_printing_key, price_date, low_price, mid_price, high_price, market_price, direct_low_price,
       has_market_price, days_since_set_release, is_set_cohort_eligible, is_presale
FROM fact_landed JOIN marks USING (landing_day)
WHERE mark IS NULL OR price_date > mark
"""

ATTRIBUTE_PIVOT_CONFLICTS_SQL = r"""
WITH attrs AS (
    SELECT productId AS product_id, a.name AS attribute_name, a.value AS value
    FROM (SELECT productId, unnest(extendedData) AS a FROM products)
    WHERE a.name IN ('Number', 'Rarity', 'CardType', 'Stage', 'HP', 'Card Text') AND a.value IS NOT NULL
)
SELECT product_id, attribute_name, count(DISTINCT value) AS n_values, max(value) AS kept_value
FROM attrs GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2
"""

FLATTEN_CATALOG_ATTRIBUTES_SQL = r"""
SELECT productId, a.name AS attributeName, a.displayName AS attributeDisplayName, a.value AS attributeValue
FROM (SELECT productId, unnest(extendedData) AS a FROM products)
"""

NULL_PRICE_KEYS_SQL = r"""
SELECT 'productId' AS failed_column, * FROM prices WHERE productId IS NULL
UNION ALL
SELECT 'subTypeName' AS failed_column, * FROM prices WHERE subTypeName IS NULL
"""

DUPLICATE_PRODUCT_IDS_SQL = r"""
SELECT productId, count(*) AS n_rows FROM products WHERE productId IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

RAW_SOURCE_CHECKS_SQL = r"""
WITH c AS (
    SELECT 'prices.productId:not_null' AS check_name, (SELECT count(*) FROM prices WHERE productId IS NULL) AS failures
    UNION ALL SELECT 'prices.subTypeName:not_null', (SELECT count(*) FROM prices WHERE subTypeName IS NULL)
    UNION ALL SELECT 'products.productId:not_null', (SELECT count(*) FROM products WHERE productId IS NULL)
    UNION ALL SELECT 'products.productId:unique',
        (SELECT count(*) FROM (SELECT productId FROM products WHERE productId IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'product_attributes.productId:not_null',
        (SELECT count(*) FROM (SELECT productId, unnest(extendedData) FROM products) WHERE productId IS NULL)
    UNION ALL SELECT 'card_sets.groupId:not_null', (SELECT count(*) FROM card_sets WHERE groupId IS NULL)
    UNION ALL SELECT 'card_sets.groupId:unique',
        (SELECT count(*) FROM (SELECT groupId FROM card_sets WHERE groupId IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
)
SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status FROM c
"""

RELEASE_DATE_AUDIT_SQL = WAREHOUSE_CTES + r"""
SELECT s.set_id, s.set_name, o.set_id IS NOT NULL AS has_override,
       o.set_release_date AS override_date, o.is_cohort_eligible AS override_cohort_eligible
FROM stage_sets s LEFT JOIN overrides o ON o.set_id = s.set_id
WHERE s.set_published_date = DATE '2025-04-30'
"""

UNREVIEWED_RECENT_RELEASES_SQL = WAREHOUSE_CTES + r"""
SELECT set_id, set_name, set_published_date, CAST(DATE '2025-04-30' - set_published_date AS BIGINT) AS days_before
FROM stage_sets
WHERE set_published_date BETWEEN DATE '2025-04-30' - INTERVAL 30 DAY AND DATE '2025-04-30'
  AND set_id NOT IN (SELECT set_id FROM release_overrides WHERE set_id IS NOT NULL)
"""

PRICE_FRESHNESS_SQL = r"""
WITH n AS (SELECT max(price_date) AS newest_price_date FROM prices)
SELECT newest_price_date,
       CAST(epoch_us(TIMESTAMP '2025-04-30 00:00:00') - epoch_us(CAST(newest_price_date AS TIMESTAMP)) AS DOUBLE) / 3.6e9 AS age_hours,
       CASE WHEN CAST(epoch_us(TIMESTAMP '2025-04-30 00:00:00') - epoch_us(CAST(newest_price_date AS TIMESTAMP)) AS DOUBLE) / 3.6e9 <= 48 THEN 'pass'
            WHEN CAST(epoch_us(TIMESTAMP '2025-04-30 00:00:00') - epoch_us(CAST(newest_price_date AS TIMESTAMP)) AS DOUBLE) / 3.6e9 <= 120 THEN 'warn'
            ELSE 'error' END AS status
FROM n
"""

PENDING_LANDING_DATES_SQL = r"""
WITH days AS (
    SELECT CAST(d AS DATE) AS price_date
    FROM generate_series((SELECT CAST(min(price_date) AS TIMESTAMP) FROM prices), TIMESTAMP '2025-04-30', INTERVAL 1 DAY) t(d)
)
SELECT price_date, CASE WHEN price_date >= DATE '2025-04-30' THEN 'live' ELSE 'archive' END AS route
FROM days WHERE price_date NOT IN (SELECT DISTINCT price_date FROM prices)
"""

# The fact built from rows landed before the start of the latest landing day,
# plus the full build's rows dated after that fact's greatest date.
INCREMENTAL_FACT_LOAD_SQL = "WITH target_rows AS (" + (
    WAREHOUSE_CTES.replace(
        "SELECT DISTINCT * FROM prices WHERE productId IS NOT NULL",
        "SELECT DISTINCT * FROM prices WHERE landed_at < (SELECT CAST(CAST(max(landed_at) AS DATE) AS TIMESTAMP) FROM prices) AND productId IS NOT NULL",
    )
    + " SELECT * FROM fact), full_rows AS (" + WAREHOUSE_CTES + " SELECT * FROM fact) "
    + "SELECT * FROM target_rows UNION ALL SELECT * FROM full_rows "
    + "WHERE price_date > (SELECT max(price_date) FROM target_rows) OR (SELECT max(price_date) FROM target_rows) IS NULL"
)

REFRESH_PARITY_SQL = (
    "WITH full_fact AS (" + DAILY_PRICE_FACT_SQL + "), incr AS (" + REPLAY_DAILY_INCREMENTS_SQL + ") "
    + "SELECT (SELECT count(*) FROM full_fact) AS full_rows, (SELECT count(*) FROM incr) AS incremental_rows, "
    + "(SELECT count(*) FROM (SELECT * FROM full_fact EXCEPT ALL SELECT * FROM incr)) AS only_in_full, "
    + "(SELECT count(*) FROM (SELECT * FROM incr EXCEPT ALL SELECT * FROM full_fact)) AS only_in_incremental, "
    + "(SELECT count(*) FROM (SELECT * FROM full_fact EXCEPT ALL SELECT * FROM incr)) = 0 "
    + "AND (SELECT count(*) FROM (SELECT * FROM incr EXCEPT ALL SELECT * FROM full_fact)) = 0 AS in_parity"
)

DOCUMENT_CTES = r"""
WITH docs AS (
    SELECT path, fetched_at,
           CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS obj
    FROM price_docs
), parsed AS (
    SELECT path, fetched_at, obj,
           CAST(regexp_extract(path, '^(\d{4}-\d{2}-\d{2})/([^/]+)/([^/]+)/prices$', 1) AS DATE) AS doc_day,
           TRY_CAST(regexp_extract(path, '^(\d{4}-\d{2}-\d{2})/([^/]+)/([^/]+)/prices$', 3) AS BIGINT) AS doc_group,
           json_extract_string(obj, '$.success') AS success,
           json_extract(obj, '$.results') AS results
    FROM docs
), elements AS (
    SELECT p.doc_group, p.doc_day, p.success,
           unnest(from_json(p.results, '[{"productId":"BIGINT","subTypeName":"VARCHAR","lowPrice":"DOUBLE","midPrice":"DOUBLE","highPrice":"DOUBLE","marketPrice":"DOUBLE","directLowPrice":"DOUBLE"}]')) AS r
    FROM parsed p WHERE p.obj IS NOT NULL AND json_type(p.results) = 'ARRAY'
), rows AS (
    SELECT r.productId AS productId, doc_group AS groupId, r.subTypeName AS subTypeName, r.lowPrice AS lowPrice,
           r.midPrice AS midPrice, r.highPrice AS highPrice, r.marketPrice AS marketPrice,
           r.directLowPrice AS directLowPrice, doc_day AS price_date, success
    FROM elements
)
"""

READ_ARCHIVE_PRICES_SQL = DOCUMENT_CTES + r"""
SELECT productId, groupId, subTypeName, lowPrice, midPrice, highPrice, marketPrice, directLowPrice, price_date FROM rows
"""

PARSE_PRICE_ENVELOPES_SQL = DOCUMENT_CTES + r"""
SELECT productId, groupId, subTypeName, lowPrice, midPrice, highPrice, marketPrice, directLowPrice, price_date FROM rows
WHERE success IS NULL OR success <> 'false'
"""

QUARANTINED_PRICE_DOCUMENTS_SQL = DOCUMENT_CTES + r"""
SELECT path,
       CASE WHEN obj IS NULL THEN 'unreadable' WHEN success = 'false' THEN 'failed' ELSE 'empty' END AS reason,
       fetched_at
FROM parsed
WHERE obj IS NULL OR success = 'false' OR results IS NULL OR json_type(results) = 'NULL'
"""

LAND_PRICE_DOCUMENTS_SQL = DOCUMENT_CTES + r"""
SELECT productId, groupId, subTypeName, lowPrice, midPrice, highPrice, marketPrice, directLowPrice, price_date FROM rows
WHERE price_date IS NOT NULL AND price_date NOT IN (SELECT DISTINCT price_date FROM prices)
"""

STREAM_FEED_MONITOR_SQL = r"""
SELECT price_date, count(*) AS n_rows,
       count(DISTINCT CASE WHEN productId IS NOT NULL AND subTypeName IS NOT NULL THEN (productId, subTypeName) END) AS n_printings,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM prices GROUP BY 1
"""

# The fact built from the archive documents' rows (same catalog and lookups),
# upserted into the full fact by printing and day.
_ARCHIVE_FACT = (
    DOCUMENT_CTES.rstrip().rstrip(")").rstrip()
    + "\n), archive_rows AS (SELECT productId, groupId, subTypeName, lowPrice, midPrice, highPrice, marketPrice, directLowPrice, price_date FROM rows),\n"
    + WAREHOUSE_CTES.strip()[len("WITH "):].replace(
        "SELECT DISTINCT * FROM prices WHERE", "SELECT DISTINCT * FROM archive_rows WHERE"
    )
    + "\nSELECT * FROM fact"
)

RESTATE_FACT_DAYS_SQL = (
    "WITH target AS (" + WAREHOUSE_CTES + " SELECT * FROM fact), batch AS (SELECT DISTINCT * FROM (" + _ARCHIVE_FACT + ")) "
    + "SELECT t.* FROM target t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.card_printing_key = t.card_printing_key "
    + "AND b.price_date = t.price_date) UNION ALL SELECT * FROM batch"
)

RELEASE_DECAY_DISPLAY_SQL = (
    "WITH idx AS (" + RELEASE_DECAY_INDEX_SQL + ") "
    + "SELECT rarity_tier, max(index_value) FILTER (WHERE age_bucket = '0-29') AS \"0-29\", "
    + "max(index_value) FILTER (WHERE age_bucket = '30-89') AS \"30-89\", "
    + "max(index_value) FILTER (WHERE age_bucket = '90-179') AS \"90-179\", "
    + "max(index_value) FILTER (WHERE age_bucket = '180-364') AS \"180-364\", max(change_pct) AS change_pct "
    + "FROM idx GROUP BY rarity_tier"
)

DROPPED_ROWS_BY_STAGE_SQL = WAREHOUSE_CTES + r"""
, flags AS (
    SELECT s.*, d.is_analysis_eligible
    FROM price_snapshots s LEFT JOIN printing_dimension d USING (card_printing_key)
), counts AS (
    SELECT 'null_key' AS stage, (SELECT count(*) FROM prices WHERE productId IS NULL OR subTypeName IS NULL) AS n_rows
    UNION ALL SELECT 'repeated_row',
        (SELECT count(*) FROM prices WHERE productId IS NOT NULL AND subTypeName IS NOT NULL) - (SELECT count(*) FROM raw_keyed)
    UNION ALL SELECT 'uncatalogued', (SELECT count(*) FROM raw_keyed) - (SELECT count(*) FROM price_snapshots)
    UNION ALL SELECT 'sealed', (SELECT count(*) FROM flags WHERE is_sealed_product)
    UNION ALL SELECT 'ineligible', (SELECT count(*) FROM flags WHERE NOT is_sealed_product AND NOT is_analysis_eligible)
    UNION ALL SELECT 'presale', (SELECT count(*) FROM flags WHERE NOT is_sealed_product AND is_analysis_eligible
                                   AND COALESCE(days_since_set_release < 0, FALSE))
    UNION ALL SELECT 'no_market_price', (SELECT count(*) FROM flags WHERE NOT is_sealed_product AND is_analysis_eligible
                                   AND NOT COALESCE(days_since_set_release < 0, FALSE) AND market_price IS NULL)
    UNION ALL SELECT 'kept', (SELECT count(*) FROM metrics)
)
SELECT stage, CAST(n_rows AS BIGINT) AS n_rows FROM counts
"""

# Query name -> reference SQL, for the queries whose result SQL states exactly.
TIER_PRICE_INDEX_SQL = WAREHOUSE_CTES + r"""
, daily AS (
    SELECT rarity_tier, card_printing_key, price_date, median(CAST(market_price AS DOUBLE)) AS price
    FROM metrics_tiered WHERE market_price > 0 GROUP BY 1, 2, 3
), compared AS (
    SELECT *, lag(price) OVER (PARTITION BY card_printing_key ORDER BY price_date) AS before FROM daily
), links AS (
    SELECT rarity_tier, price_date, count(*) AS n_printings, count(before) AS n_compared,
           coalesce(exp(avg(ln(price / before))), 1.0) AS link
    FROM compared GROUP BY 1, 2
)
SELECT *, 100 * exp(sum(ln(link)) OVER (PARTITION BY rarity_tier ORDER BY price_date)) AS index_value FROM links
"""

# The rows that the daily load never took.
RECOVER_LATE_FACT_DAYS_SQL = (
    "WITH complete AS (" + DAILY_PRICE_FACT_SQL + "), stored AS (" + REPLAY_DAILY_INCREMENTS_SQL + r""")
SELECT * FROM complete ANTI JOIN stored USING (card_printing_key, price_date)
"""
)

# Fact rows with and without the overrides, matched on the columns that overrides leave alone.
APPLY_RELEASE_CORRECTIONS_SQL = (
    "WITH corrected AS (" + DAILY_PRICE_FACT_SQL + "), stored AS ("
    + DAILY_PRICE_FACT_SQL.replace("FROM release_overrides", "FROM (FROM release_overrides LIMIT 0)") + r""")
SELECT DISTINCT c.card_printing_key, c.price_date, c.days_since_set_release, c.is_set_cohort_eligible, c.is_presale,
       s.days_since_set_release, s.is_set_cohort_eligible, s.is_presale
FROM corrected c JOIN stored s USING (card_printing_key, price_date)
WHERE (c.days_since_set_release, c.is_set_cohort_eligible, c.is_presale)
      IS DISTINCT FROM (s.days_since_set_release, s.is_set_cohort_eligible, s.is_presale)
"""
)

QUALITY_HISTORY_SQL = WAREHOUSE_CTES + r"""
, repeats AS (
    SELECT 'stage_prices:unique' AS check_name, price_date, count(*) AS n FROM stage_prices GROUP BY 2, product_id, printing_type
    UNION ALL SELECT 'price_snapshots:unique', price_date, count(*) FROM price_snapshots GROUP BY 2, card_printing_key
    UNION ALL SELECT 'build_daily_price_fact:unique', price_date, count(*) FROM fact GROUP BY 2, card_printing_key
    UNION ALL SELECT 'build_price_metrics:unique', price_date, count(*) FROM metrics GROUP BY 2, card_printing_key
), results AS (
    SELECT check_name, price_date, sum(n)::BIGINT AS n_rows, count(*) FILTER (n > 1) AS failures, 'error' AS severity
    FROM repeats GROUP BY 1, 2
    UNION ALL SELECT 'prices.productId:not_null', price_date, count(*), count(*) FILTER (productId IS NULL), 'error' FROM prices GROUP BY 2
    UNION ALL SELECT 'prices.subTypeName:not_null', price_date, count(*), count(*) FILTER (subTypeName IS NULL), 'error' FROM prices GROUP BY 2
    UNION ALL SELECT 'build_price_metrics.pct_change_1d:between', price_date, count(*),
           count(*) FILTER (prev_day_price >= 1 AND pct_change_1d NOT BETWEEN -99 AND 1000), 'warn' FROM metrics GROUP BY 2
    UNION ALL SELECT 'build_price_metrics.pct_change_7d:between', price_date, count(*),
           count(*) FILTER (prev_week_price >= 1 AND pct_change_7d NOT BETWEEN -99 AND 2000), 'warn' FROM metrics GROUP BY 2
)
SELECT check_name, price_date, n_rows, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END FROM results
"""

SET_COMPLETION_COST_SQL = WAREHOUSE_CTES + r"""
, cards AS (
    SELECT set_id, count(DISTINCT product_id) AS n_cards FROM printing_dimension
    WHERE is_analysis_eligible AND set_id IS NOT NULL GROUP BY 1
), daily AS (
    SELECT set_id, product_id, card_printing_key, price_date, min(market_price) AS price
    FROM metrics JOIN printing_dimension USING (card_printing_key) GROUP BY 1, 2, 3, 4
), held AS (
    SELECT *, lead(price_date) OVER (PARTITION BY card_printing_key ORDER BY price_date) AS until FROM daily
), costs AS (
    SELECT h.set_id, h.product_id, d.price_date, min(h.price) AS cost
    FROM held h JOIN (SELECT DISTINCT price_date FROM metrics) d
      ON d.price_date >= h.price_date AND (h.until IS NULL OR d.price_date < h.until)
    GROUP BY 1, 2, 3
)
SELECT set_id, price_date, any_value(n_cards), count(*), sum(cost) FROM costs JOIN cards USING (set_id) GROUP BY 1, 2
"""

OUTLIER_AFTERMATH_SQL = WAREHOUSE_CTES + r"""
, aftermath AS (
    SELECT v.card_printing_key, v.price_date, v.prev_day_price, v.market_price, count(n.market_price) AS n_after,
           median(CAST(n.market_price AS DOUBLE)) AS median_after
    FROM metrics v LEFT JOIN metrics n ON n.card_printing_key = v.card_printing_key
         AND n.observation_number BETWEEN v.observation_number + 1 AND v.observation_number + 7
    WHERE v.prev_day_price >= 1 AND v.pct_change_1d NOT BETWEEN -99 AND 1000
    GROUP BY ALL
)
SELECT *, (median_after - prev_day_price) / (market_price - prev_day_price) FROM aftermath
"""

PRINTING_VOLATILITY_SQL = WAREHOUSE_CTES + r"""
, printings AS (
    SELECT card_printing_key, rarity_tier, count(pct_change_1d) AS n_changes, stddev_samp(pct_change_1d) AS volatility,
           count(pct_change_1d) FILTER (is_move_material) AS n_material_changes,
           stddev_samp(pct_change_1d) FILTER (is_move_material) AS material_volatility
    FROM metrics_tiered GROUP BY 1, 2
)
SELECT *, median(volatility) OVER (PARTITION BY rarity_tier) FROM printings
"""

CATALOG_MATCH_KEYS_SQL = WAREHOUSE_CTES + r"""
, cards AS (
    SELECT p.group_id, nullif(lower(trim(s.set_abbreviation)), '') AS code,
           nullif(lower(trim(split_part(p.card_number, '/', 1))), '') AS number
    FROM stage_products p LEFT JOIN stage_sets s ON s.set_id = p.group_id WHERE NOT p.is_sealed_product
), holders AS (
    SELECT code, number, count(*) AS n FROM cards WHERE code IS NOT NULL AND number IS NOT NULL GROUP BY 1, 2
)
SELECT group_id, count(*), count(*) FILTER (n = 1), count(*) FILTER (n > 1), count(*) FILTER (n IS NULL),
       100.0 * count(*) FILTER (n IS DISTINCT FROM 1) / count(*)
FROM cards LEFT JOIN holders USING (code, number) GROUP BY 1
"""

SET_RELEASE_CURVES_SQL = WAREHOUSE_CTES + r"""
, weeks AS (
    SELECT d.set_id, m.days_since_set_release // 7 AS week, count(DISTINCT card_printing_key) AS n_printings,
           count(*) AS n_rows, median(CAST(m.market_price AS DOUBLE)) AS median_price
    FROM metrics m JOIN printing_dimension d USING (card_printing_key)
    WHERE m.is_set_cohort_eligible AND m.days_since_set_release IS NOT NULL GROUP BY 1, 2
)
SELECT w.*, 100 * w.median_price / nullif(r.median_price, 0)
FROM weeks w LEFT JOIN weeks r ON r.set_id = w.set_id AND r.week = 0
"""

SEALED_SINGLE_PREMIUM_SQL = WAREHOUSE_CTES + r"""
, compared AS (
    SELECT p.set_id, s.is_sealed_product AS sealed, CAST(s.market_price AS DOUBLE) AS price,
           CASE WHEN s.days_since_set_release < 30 THEN '0-29' WHEN s.days_since_set_release < 90 THEN '30-89'
                WHEN s.days_since_set_release < 180 THEN '90-179' WHEN s.days_since_set_release < 365 THEN '180-364'
                ELSE '365+' END AS age_bucket
    FROM price_snapshots s JOIN card_printings p USING (card_printing_key)
    LEFT JOIN printing_dimension d USING (card_printing_key)
    WHERE s.has_market_price AND s.is_set_cohort_eligible AND s.days_since_set_release >= 0
      AND (s.is_sealed_product OR d.is_analysis_eligible)
), cells AS (
    SELECT set_id, age_bucket, count(*) FILTER (sealed) AS n_sealed, count(*) FILTER (NOT sealed) AS n_single,
           median(price) FILTER (sealed) AS sealed_median, median(price) FILTER (NOT sealed) AS single_median
    FROM compared GROUP BY 1, 2
)
SELECT *, sealed_median / nullif(single_median, 0) FROM cells WHERE n_sealed > 0 AND n_single > 0
"""

REFERENCE_SQL = {
    "set_release_curves": SET_RELEASE_CURVES_SQL,
    "sealed_single_premium": SEALED_SINGLE_PREMIUM_SQL,
    "set_completion_cost": SET_COMPLETION_COST_SQL,
    "outlier_aftermath": OUTLIER_AFTERMATH_SQL,
    "printing_volatility": PRINTING_VOLATILITY_SQL,
    "catalog_match_keys": CATALOG_MATCH_KEYS_SQL,
    "tier_price_index": TIER_PRICE_INDEX_SQL,
    "recover_late_fact_days": RECOVER_LATE_FACT_DAYS_SQL,
    "apply_release_corrections": APPLY_RELEASE_CORRECTIONS_SQL,
    "quality_history": QUALITY_HISTORY_SQL,
    "refresh_catalog": PRINTING_DIMENSION_SQL,
    "stage_prices": STAGE_PRICES_SQL,
    "stage_products": STAGE_PRODUCTS_SQL,
    "stage_sets": STAGE_SETS_SQL,
    "observed_printings": OBSERVED_PRINTINGS_SQL,
    "card_printings": CARD_PRINTINGS_SQL,
    "price_snapshots": PRICE_SNAPSHOTS_SQL,
    "printing_dimension": PRINTING_DIMENSION_SQL,
    "build_daily_price_fact": DAILY_PRICE_FACT_SQL,
    "build_price_metrics": PRICE_METRICS_SQL,
    "fact_by_printing": PRICE_METRICS_SQL,
    "release_decay_index": RELEASE_DECAY_INDEX_SQL,
    "daily_price_profile": DAILY_PRICE_PROFILE_SQL,
    "price_coverage_by_tier": PRICE_COVERAGE_BY_TIER_SQL,
    "feed_date_gaps": FEED_DATE_GAPS_SQL,
    "monthly_completeness": MONTHLY_COMPLETENESS_SQL,
    "extreme_move_rates": EXTREME_MOVE_RATES_SQL,
    "daily_move_bound_violations": DAILY_MOVE_BOUND_VIOLATIONS_SQL,
    "bucket_population": BUCKET_POPULATION_SQL,
    "continuity_breakdown": CONTINUITY_BREAKDOWN_SQL,
    "printing_premium": PRINTING_PREMIUM_SQL,
    "premium_by_set": PREMIUM_BY_SET_SQL,
    "cohort_release_decay": COHORT_RELEASE_DECAY_SQL,
    "sealed_vs_single_decay": SEALED_VS_SINGLE_DECAY_SQL,
    "distance_from_all_time_high": DISTANCE_FROM_ALL_TIME_HIGH_SQL,
    "top_daily_movers": TOP_DAILY_MOVERS_SQL,
    "series_gap_profile": SERIES_GAP_PROFILE_SQL,
    "tier_daily_median_series": TIER_DAILY_MEDIAN_SERIES_SQL,
    "rarity_counts": RARITY_COUNTS_SQL,
    "unmapped_rarities": UNMAPPED_RARITIES_SQL,
    "printing_type_counts": PRINTING_TYPE_COUNTS_SQL,
    "exclusion_rates": EXCLUSION_RATES_SQL,
    "eligible_release_range": ELIGIBLE_RELEASE_RANGE_SQL,
    "outliers_by_direction": OUTLIERS_BY_DIRECTION_SQL,
    "outliers_by_date": OUTLIERS_BY_DATE_SQL,
    "weekly_move_bound_violations": WEEKLY_MOVE_BOUND_VIOLATIONS_SQL,
    "uncatalogued_price_products": UNCATALOGUED_PRICE_PRODUCTS_SQL,
    "orphan_product_sets": ORPHAN_PRODUCT_SETS_SQL,
    "unknown_printing_types": UNKNOWN_PRINTING_TYPES_SQL,
    "printings_without_release_date": PRINTINGS_WITHOUT_RELEASE_DATE_SQL,
    "duplicate_price_keys": DUPLICATE_PRICE_KEYS_SQL,
    "late_landed_days": LATE_LANDED_DAYS_SQL,
    "replay_daily_increments": REPLAY_DAILY_INCREMENTS_SQL,
    "attribute_pivot_conflicts": ATTRIBUTE_PIVOT_CONFLICTS_SQL,
    "flatten_catalog_attributes": FLATTEN_CATALOG_ATTRIBUTES_SQL,
    "null_price_keys": NULL_PRICE_KEYS_SQL,
    "duplicate_product_ids": DUPLICATE_PRODUCT_IDS_SQL,
    "raw_source_checks": RAW_SOURCE_CHECKS_SQL,
    "release_date_audit": RELEASE_DATE_AUDIT_SQL,
    "unreviewed_recent_releases": UNREVIEWED_RECENT_RELEASES_SQL,
    "price_freshness": PRICE_FRESHNESS_SQL,
    "pending_landing_dates": PENDING_LANDING_DATES_SQL,
    "incremental_fact_load": INCREMENTAL_FACT_LOAD_SQL,
    "refresh_parity": REFRESH_PARITY_SQL,
    "read_archive_prices": READ_ARCHIVE_PRICES_SQL,
    "parse_price_envelopes": PARSE_PRICE_ENVELOPES_SQL,
    "quarantined_price_documents": QUARANTINED_PRICE_DOCUMENTS_SQL,
    "land_price_documents": LAND_PRICE_DOCUMENTS_SQL,
    "restate_fact_days": RESTATE_FACT_DAYS_SQL,
    "release_decay_display": RELEASE_DECAY_DISPLAY_SQL,
    "stream_feed_monitor": STREAM_FEED_MONITOR_SQL,
    "stream_fact_append": REPLAY_DAILY_INCREMENTS_SQL,
    "stream_land_price_documents": LAND_PRICE_DOCUMENTS_SQL,
    "dropped_rows_by_stage": DROPPED_ROWS_BY_STAGE_SQL,
}
