"""DuckDB SQL stating what the order-upkeep jobs return."""

_T0 = """
WITH t0 AS (SELECT order_id, order_timestamp, customer_id, country, amount, status,
                   CAST(order_timestamp AS DATE) AS order_date FROM web_orders)
"""

PARTITION_COUNTS = _T0 + """
SELECT country, order_date, count(*) AS row_count FROM t0 WHERE country = 'UK' GROUP BY ALL
"""

PARTITION_FILTER = _T0 + """
SELECT * FROM t0 WHERE country = 'US' AND order_date = DATE '2024-01-20'
"""

LIST_PARTITIONS = _T0 + "SELECT DISTINCT country, order_date FROM t0"

STATUS_UPDATE = _T0 + """
SELECT order_id, order_timestamp, customer_id, country, amount,
       CASE WHEN status = 'CREATED' THEN 'PAID' ELSE status END AS status, order_date
FROM t0
"""

CANCEL_BAND = _T0 + """
SELECT order_id, order_timestamp, customer_id, country, amount,
       CASE WHEN amount BETWEEN 50 AND 200 THEN 'CANCELLED' ELSE status END AS status, order_date
FROM t0
"""

DELETE_SMALL = _T0 + "SELECT * FROM t0 WHERE NOT coalesce(amount < 210, false)"

TIME_TRAVEL = STATUS_UPDATE

CLUSTER_BY_CUSTOMER = """
SELECT order_id, order_timestamp, customer_id, country, amount, status FROM web_orders
"""

COMPACTION = CLUSTER_BY_CUSTOMER

PARTITIONED_WRITE = _T0 + "SELECT * FROM t0"
