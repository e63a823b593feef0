"""DuckDB SQL stating what the point-of-sale jobs return."""

# Date text of the exact form YYYY-MM-DD naming a real day, else NULL.
_DAY = ("CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}') "
        "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END")

SALES_BY_STORE = """
SELECT store_id, coalesce(sum(total), 0.0) AS total_sales FROM pos_transactions GROUP BY store_id
"""

SALES_BY_DAY = f"""
SELECT {_DAY} AS sales_date, coalesce(sum(total), 0.0) AS total_sales
FROM pos_transactions WHERE {_DAY} IS NOT NULL GROUP BY 1
"""

SALES_BY_PRODUCT_ID = """
SELECT product_id, coalesce(sum(total), 0.0) AS total_sales
FROM pos_transactions WHERE product_id IS NOT NULL GROUP BY product_id
"""

_USABLE = f"""
WITH usable AS (
  SELECT transaction_id, store_id, store_name, {_DAY} AS date, product_id, product_name,
         quantity, unit_price, total, customer_id, promo_code
  FROM pos_transactions
  WHERE quantity IS NOT NULL AND {_DAY} IS NOT NULL AND product_id IS NOT NULL)
"""

SALES_BY_PRODUCT_NAME = _USABLE + """
SELECT product_name, sum(total) AS total_sales FROM usable
WHERE product_name IS NOT NULL GROUP BY product_name
"""

AVG_QUANTITY_BY_PRODUCT = """
SELECT product_id, avg(quantity) AS avg_quantity
FROM pos_transactions WHERE product_id IS NOT NULL GROUP BY product_id
"""

HIGH_VALUE_TRANSACTIONS = """
SELECT transaction_id, total, store_id, store_name FROM pos_transactions WHERE total > 50
"""

_CLEAN = _USABLE + """
, commonest AS (
  SELECT promo_code FROM usable WHERE promo_code IS NOT NULL
  GROUP BY promo_code ORDER BY count(*) DESC, promo_code LIMIT 1),
clean AS (
  SELECT DISTINCT transaction_id, store_id, store_name, date, product_id, product_name, quantity,
         unit_price, total, customer_id,
         coalesce(promo_code, (SELECT promo_code FROM commonest)) AS promo_code,
         0.9 * total AS discounted_price, 0.3 * total AS profit
  FROM usable)
"""

CLEAN_TRANSACTIONS = _CLEAN + "SELECT * FROM clean"

TOP_PRODUCTS = _CLEAN + """
SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM clean
WHERE product_name IS NOT NULL GROUP BY product_name
ORDER BY total_quantity DESC, product_name LIMIT 5
"""

DATE_RANGE_TOTAL = f"""
SELECT coalesce(sum(total), 0.0) AS range_total FROM pos_transactions
WHERE {_DAY} BETWEEN DATE '2025-10-10' AND DATE '2025-11-10'
"""

ALL_BUT_LAST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (ORDER BY transaction_id DESC) AS rn FROM pos_transactions)
WHERE rn > 5
"""

DUPLICATE_ROWS = """
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_transactions)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_transactions))
         AS duplicate_rows
FROM pos_transactions
"""

MISSING_CELLS = """
SELECT transaction_id, store_id IS NULL AS store_id_missing,
       store_name IS NULL AS store_name_missing, date IS NULL AS date_missing,
       product_id IS NULL AS product_id_missing, product_name IS NULL AS product_name_missing,
       quantity IS NULL AS quantity_missing, unit_price IS NULL AS unit_price_missing,
       total IS NULL AS total_missing, customer_id IS NULL AS customer_id_missing,
       promo_code IS NULL AS promo_code_missing
FROM pos_transactions
"""

BASKET_STATISTICS = """
SELECT store_id, count(total) AS baskets, avg(total) AS average_basket, stddev_samp(total) AS stddev_basket,
       min(total) AS min_basket, quantile_cont(total, 0.25) AS lower_quartile, quantile_cont(total, 0.5) AS median_basket,
       quantile_cont(total, 0.75) AS upper_quartile, max(total) AS max_basket
FROM pos_transactions GROUP BY store_id
"""

ROW_LOOKUP = """
SELECT * FROM (SELECT 'last' AS pick, * FROM pos_transactions ORDER BY transaction_id DESC LIMIT 1)
UNION ALL SELECT 'id' AS pick, * FROM pos_transactions WHERE transaction_id = 501
"""
