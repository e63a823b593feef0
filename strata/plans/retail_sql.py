"""DuckDB SQL stating what the retail jobs return, over the input tables
registered as views under their names. Used to test the Spark jobs."""

# Newest bronze row per transaction id (ties broken by the whole row), with the
# silver columns derived and the validity verdict.
_CHOSEN_SALES = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingestion_timestamp DESC,
             transaction_timestamp DESC NULLS LAST, store_id DESC NULLS LAST,
             product_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
             discount DESC NULLS LAST, currency DESC NULLS LAST,
             source_system DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM txn_bronze),
derived AS (
  SELECT transaction_id, transaction_timestamp, store_id, product_id, quantity, unit_price,
         discount, currency, ingestion_timestamp AS bronze_ingestion_timestamp,
         source_system, source_file,
         current_timestamp AS silver_processing_timestamp,
         CASE WHEN regexp_full_match(transaction_timestamp,
                                     '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
              THEN try_strptime(replace(transaction_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S')
         END AS transaction_ts_utc,
         CAST(CASE currency WHEN 'USD' THEN 1.0 WHEN 'INR' THEN 0.012 WHEN 'EUR' THEN 1.1 END
              AS DOUBLE) AS exchange_rate,
         CAST(round(quantity * unit_price - discount, 2) AS DECIMAL(24,2))
           AS total_amount_corrected
  FROM ranked WHERE rn = 1),
chosen AS (
  SELECT *, CAST(total_amount_corrected AS DOUBLE) * exchange_rate AS total_amount_usd,
         coalesce(quantity > 0 AND product_id IS NOT NULL AND store_id IS NOT NULL
                  AND exchange_rate IS NOT NULL, false) AS is_valid
  FROM derived),
silver AS (SELECT * EXCLUDE (is_valid) FROM chosen WHERE is_valid)
"""

SILVER_SALES = _CHOSEN_SALES + "SELECT * FROM silver"

SALES_QUARANTINE = _CHOSEN_SALES + "SELECT * EXCLUDE (is_valid) FROM chosen WHERE NOT is_valid"

SILVER_STORES = """
SELECT store_id, store_name, region, country, current_timestamp AS silver_processing_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY store_id
        ORDER BY store_name NULLS FIRST, region NULLS FIRST, country NULLS FIRST) AS rn
      FROM store_master WHERE store_id IS NOT NULL)
WHERE rn = 1
"""

SILVER_PRODUCTS = """
SELECT product_id, product_name, category, brand, standard_price
FROM (SELECT *, row_number() OVER (PARTITION BY product_id
        ORDER BY product_name NULLS FIRST, category NULLS FIRST, brand NULLS FIRST,
                 standard_price NULLS FIRST) AS rn
      FROM product_master WHERE product_id IS NOT NULL)
WHERE rn = 1
"""

DAILY_SALES = _CHOSEN_SALES + """
SELECT CAST(transaction_ts_utc AS DATE) AS sales_date,
       count(DISTINCT transaction_id) AS total_orders,
       CAST(round(sum(CAST(total_amount_usd AS DECIMAL(32,6))), 2) AS DOUBLE) AS total_revenue_usd
FROM silver GROUP BY 1
"""

MONTHLY_REVENUE = _CHOSEN_SALES + """
SELECT CAST(year(transaction_ts_utc) AS INTEGER) AS year,
       CAST(month(transaction_ts_utc) AS INTEGER) AS month,
       CAST(round(sum(CAST(total_amount_usd AS DECIMAL(32,6))), 2) AS DOUBLE) AS total_revenue_usd
FROM silver GROUP BY 1, 2
"""

PRODUCT_PERFORMANCE = _CHOSEN_SALES + """
, products AS (""" + SILVER_PRODUCTS + """)
SELECT s.product_id, p.product_name, p.category, p.brand,
       CAST(sum(s.quantity) AS BIGINT) AS total_quantity_sold,
       round(sum(s.total_amount_usd), 2) AS total_revenue_usd
FROM silver s JOIN products p ON s.product_id = p.product_id
GROUP BY s.product_id, p.product_name, p.category, p.brand
"""

STORE_REVENUE = _CHOSEN_SALES + """
, stores AS (""" + SILVER_STORES + """)
SELECT s.store_id, t.store_name, t.region, t.country,
       round(sum(s.total_amount_usd), 2) AS total_revenue_usd,
       count(DISTINCT s.transaction_id) AS total_transactions
FROM silver s JOIN stores t ON s.store_id = t.store_id
GROUP BY s.store_id, t.store_name, t.region, t.country
"""

LAYER_COUNTS = _CHOSEN_SALES + """
SELECT (SELECT count(*) FROM txn_bronze) AS bronze_rows,
       (SELECT count(*) FROM chosen) AS distinct_ids,
       (SELECT count(*) FROM silver) AS silver_rows,
       (SELECT count(*) FROM chosen WHERE NOT is_valid) AS quarantine_rows,
       (SELECT count(*) FROM (SELECT DISTINCT CAST(transaction_ts_utc AS DATE) FROM silver))
         AS daily_rows
"""

DUPLICATE_TRANSACTIONS = """
SELECT transaction_id, sum(n) AS occurrences, count(*) AS versions
FROM (SELECT transaction_id, transaction_timestamp, store_id, product_id, quantity, unit_price,
             discount, currency, ingestion_timestamp, source_system, source_file,
             count(*) AS n
      FROM txn_bronze GROUP BY ALL)
GROUP BY transaction_id HAVING sum(n) > 1
"""

WATERMARK_ADVANCE = """
SELECT 'silver.sales' AS table_name,
       greatest(TIMESTAMP '2024-12-01 00:00:00',
                coalesce(max(ingestion_timestamp), TIMESTAMP '2024-12-01 00:00:00'))
         AS last_processed_ts,
       count(*) AS new_rows
FROM txn_bronze WHERE ingestion_timestamp > TIMESTAMP '2024-12-01 00:00:00'
"""
