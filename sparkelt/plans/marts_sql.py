"""DuckDB SQL stating what each order-mart model returns.

Tests run these over the same input tables, registered as views under their
table names, and compare the rows with the Spark models.
"""

# Wall-clock text of UTC converted to Sao Paulo wall time.
_LOCAL = "timezone('America/Sao_Paulo', timezone('UTC', CAST({c} AS TIMESTAMP)))"

_STAGED_ORDER_COLUMNS = ",\n  ".join(
    ["order_id", "customer_id", "order_status"]
    + [
        _LOCAL.format(c=c) + f" AS {c}"
        for c in (
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )
    ]
)

STG_ORDERS_SQL = f"""
SELECT
  {_STAGED_ORDER_COLUMNS}
FROM raw_orders
"""

STG_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id,
       CAST(customer_zip_code_prefix AS BIGINT) AS customer_zip_code_prefix,
       customer_city, customer_state
FROM raw_customers
"""

INT_ORDERS_CLEAN_SQL = f"""
SELECT
  {_STAGED_ORDER_COLUMNS}
FROM raw_orders
WHERE order_status IN ('shipped', 'approved', 'delivered')
"""

INT_ORDERS_JOIN_CUSTOMERS_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_status,
       CAST({_LOCAL.format(c='o.order_purchase_timestamp')} AS DATE) AS order_purchase_date,
       c.customer_unique_id, c.customer_city, c.customer_state
FROM raw_orders o
JOIN raw_customers c ON o.customer_id = c.customer_id
WHERE o.order_status IN ('shipped', 'approved', 'delivered')
"""

FACT_ORDERS_SQL = f"""
SELECT CAST(year({_LOCAL.format(c='order_purchase_timestamp')}) AS INTEGER) AS order_purchase_year,
       order_status,
       count(DISTINCT order_id) AS cnt_distinct_order,
       count(DISTINCT customer_id) AS cnt_distinct_customer
FROM raw_orders
WHERE order_status IN ('shipped', 'approved', 'delivered')
GROUP BY 1, 2
"""

FACT_ORDERS_GEOGRAPHY_SQL = f"""
SELECT CAST(year(order_purchase_date) AS INTEGER) AS order_purchase_year,
       order_status, customer_state, customer_city,
       count(DISTINCT order_id) AS cnt_distinct_order,
       count(DISTINCT customer_unique_id) AS cnt_distinct_customer
FROM ({INT_ORDERS_JOIN_CUSTOMERS_SQL}) j
GROUP BY 1, 2, 3, 4
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST
"""

GEOGRAPHY_CHECKS_SQL = f"""
WITH fact AS ({FACT_ORDERS_GEOGRAPHY_SQL}),
counts AS (
  SELECT 'not_null_order_purchase_year' AS check_name, 'warn' AS severity,
         count(*) FILTER (WHERE order_purchase_year IS NULL) AS failures FROM fact
  UNION ALL
  SELECT 'not_null_order_status', 'warn', count(*) FILTER (WHERE order_status IS NULL) FROM fact
  UNION ALL
  SELECT 'not_null_customer_state', 'warn', count(*) FILTER (WHERE customer_state IS NULL) FROM fact
  UNION ALL
  SELECT 'not_null_customer_city', 'warn', count(*) FILTER (WHERE customer_city IS NULL) FROM fact
  UNION ALL
  SELECT 'cnt_distinct_order_non_negative', 'error',
         count(*) FILTER (WHERE cnt_distinct_order < 0) FROM fact
  UNION ALL
  SELECT 'cnt_distinct_customer_non_negative', 'error',
         count(*) FILTER (WHERE cnt_distinct_customer < 0) FROM fact
)
SELECT check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM counts
"""
