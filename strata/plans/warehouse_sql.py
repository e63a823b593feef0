"""DuckDB SQL stating what the warehouse jobs return."""

DIM_CUSTOMERS = """
SELECT DISTINCT customer_id, first_name, last_name, email, signup_date, country
FROM landing_customers
"""

DIM_PRODUCTS = """
SELECT DISTINCT product_id, product_name, category, unit_price FROM landing_products
"""

# Newest valid version per order (NULL timestamp newest), per ``{by}`` group.
_FACT = """
SELECT {by_sel} order_id, order_timestamp AS order_timestamp_utc, customer_id, product_id,
       quantity, total_amount,
       CAST(CASE WHEN currency <> 'USD' THEN 1 ELSE 0 END AS INTEGER) AS currency_mismatch_flag,
       status
FROM (SELECT *, row_number() OVER (
        PARTITION BY {by_part} order_id
        ORDER BY order_timestamp DESC NULLS FIRST, customer_id DESC NULLS LAST,
                 product_id DESC NULLS LAST, quantity DESC NULLS LAST,
                 total_amount DESC NULLS LAST, currency DESC NULLS LAST,
                 status DESC NULLS LAST) AS rn
      FROM landing_orders
      WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL {where})
WHERE rn = 1
"""

FACT_ORDERS = _FACT.format(by_sel="", by_part="", where="")

BACKFILL = _FACT.format(
    by_sel="batch_date,", by_part="batch_date,",
    where="AND batch_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'")

DAILY_VOLUME_STATUS = """
SELECT batch_date, count(*) AS order_rows,
       CASE WHEN count(*) < 10 THEN 'warn_low_volume' ELSE 'normal_completion' END AS status
FROM (""" + _FACT.format(by_sel="batch_date,", by_part="batch_date,", where="") + """)
GROUP BY batch_date
"""

ORPHAN_ORDERS = """
WITH fact AS (""" + FACT_ORDERS + """),
flags AS (
  SELECT order_id, customer_id, product_id,
         customer_id IS NOT NULL AND customer_id NOT IN
           (SELECT customer_id FROM landing_customers WHERE customer_id IS NOT NULL) AS no_c,
         product_id IS NOT NULL AND product_id NOT IN
           (SELECT product_id FROM landing_products WHERE product_id IS NOT NULL) AS no_p
  FROM fact)
SELECT order_id, customer_id, product_id,
       CASE WHEN no_c AND no_p THEN 'both' WHEN no_c THEN 'customer' ELSE 'product' END AS missing
FROM flags WHERE no_c OR no_p
"""

DIMENSION_KEY_CONFLICTS = """
SELECT 'dim_customers' AS table_name, customer_id AS key_value, count(*) AS versions
FROM (""" + DIM_CUSTOMERS + """) GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_id, count(*)
FROM (""" + DIM_PRODUCTS + """) GROUP BY product_id HAVING count(*) > 1
"""

_GATES = """
WITH c AS ({customers}), p AS ({products}), f AS ({fact})
SELECT 'dim_customers' AS table_name, 'row_count' AS check_name, (SELECT count(*) FROM c) AS value,
       CASE WHEN (SELECT count(*) FROM c) >= 1 THEN 'pass' ELSE 'fail' END AS outcome
UNION ALL
SELECT 'dim_products', 'row_count', (SELECT count(*) FROM p),
       CASE WHEN (SELECT count(*) FROM p) >= 1 THEN 'pass' ELSE 'fail' END
UNION ALL
SELECT 'fact_orders', 'row_count', (SELECT count(*) FROM f),
       CASE WHEN (SELECT count(*) FROM f) >= 1 THEN 'pass' ELSE 'fail' END
UNION ALL
SELECT 'fact_orders', 'null_keys',
       (SELECT count(*) FROM f WHERE customer_id IS NULL OR product_id IS NULL),
       CASE WHEN (SELECT count(*) FROM f WHERE customer_id IS NULL OR product_id IS NULL) = 0
            THEN 'pass' ELSE 'fail' END
UNION ALL
SELECT 'fact_orders', 'volume', (SELECT count(*) FROM f),
       CASE WHEN (SELECT count(*) FROM f) < 10 THEN 'warn_low_volume'
            ELSE 'normal_completion' END
"""

QUALITY_GATES = _GATES.format(customers=DIM_CUSTOMERS, products=DIM_PRODUCTS, fact=FACT_ORDERS)

DAILY_LOAD = _GATES.format(
    customers=DIM_CUSTOMERS.replace("FROM landing_customers",
                                    "FROM landing_customers WHERE batch_date = DATE '2025-02-14'"),
    products=DIM_PRODUCTS.replace("FROM landing_products",
                                  "FROM landing_products WHERE batch_date = DATE '2025-02-14'"),
    fact=_FACT.format(by_sel="", by_part="", where="AND batch_date = DATE '2025-02-14'"))

CUSTOMER_HISTORY = """
WITH listed AS (SELECT DISTINCT * FROM landing_customers WHERE customer_id IS NOT NULL),
days AS (SELECT customer_id, batch_date, lead(batch_date) OVER (PARTITION BY customer_id ORDER BY batch_date) AS next_day,
                lag(batch_date) OVER (PARTITION BY customer_id ORDER BY batch_date) AS last_day
         FROM (SELECT DISTINCT customer_id, batch_date FROM listed)),
marked AS (SELECT l.*, d.next_day, d.last_day IS DISTINCT FROM lag(batch_date) OVER variant OR
                  lag(batch_date) OVER variant IS NULL AS begins
           FROM listed l JOIN days d USING (customer_id, batch_date)
           WINDOW variant AS (PARTITION BY customer_id, first_name, last_name, email, signup_date, country ORDER BY batch_date)),
runs AS (SELECT *, sum(begins::INT) OVER (PARTITION BY customer_id, first_name, last_name, email, signup_date, country
                                          ORDER BY batch_date) AS run FROM marked)
SELECT customer_id, first_name, last_name, email, signup_date, country, min(batch_date) AS valid_from,
       nullif(max(coalesce(next_day, DATE '9999-12-31')), DATE '9999-12-31') AS valid_to
FROM runs GROUP BY customer_id, first_name, last_name, email, signup_date, country, run
"""

# The lookups are stated as correlated subqueries: the latest file up to the day, else the first.
_KNOWN = """CASE WHEN f.{key} IS NULL THEN NULL ELSE (SELECT min(l.{value}) FROM {table} l WHERE l.{key} = f.{key} AND l.batch_date = coalesce(
    (SELECT max(batch_date) FROM {table} b WHERE b.{key} = f.{key} AND b.batch_date <= coalesce(f.day, DATE '9999-12-31')),
    (SELECT min(batch_date) FROM {table} a WHERE a.{key} = f.{key}))) END"""

MARKET_SALES = """
WITH f AS (SELECT *, CAST(order_timestamp_utc AS DATE) AS day FROM (""" + FACT_ORDERS + """)),
k AS (SELECT f.*, """ + _KNOWN.format(key="customer_id", value="country", table="landing_customers") + """ AS country,
      """ + _KNOWN.format(key="product_id", value="category", table="landing_products") + """ AS category FROM f)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, country, category, currency_mismatch_flag, count(*) AS orders,
       sum(quantity)::BIGINT AS units, sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM k GROUP BY ALL
"""
