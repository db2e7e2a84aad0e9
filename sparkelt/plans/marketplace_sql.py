"""DuckDB SQL stating what the marketplace models and reports return, used by the tests."""

from sparkelt.plans.marketplace import MARKETPLACE_TABLES, RELATIONS
from sparkelt.plans.marts_sql import INT_ORDERS_JOIN_CUSTOMERS_SQL
from sparkelt.plans.orders_sql import LATEST_ORDER_STATE_SQL

FACT_ORDER_ITEMS_SQL = f"""
WITH current_orders AS ({LATEST_ORDER_STATE_SQL}),
account AS (
  SELECT * FROM raw_customers
  QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST,
             customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) = 1)
SELECT i.order_id, i.order_item_id, o.order_status,
       CAST(timezone('America/Sao_Paulo', timezone('UTC', CAST(o.order_purchase_timestamp AS TIMESTAMP))) AS DATE)
         AS order_purchase_date,
       c.customer_unique_id, c.customer_city, c.customer_state,
       i.product_id, coalesce(n.product_category_name_english, p.product_category_name) AS product_category,
       i.seller_id, i.price, i.freight_value
FROM (SELECT DISTINCT * FROM raw_order_items) i
JOIN current_orders o ON o.order_id = i.order_id
JOIN account c ON c.customer_id = o.customer_id
LEFT JOIN raw_products p ON p.product_id = i.product_id
LEFT JOIN raw_category_names n ON n.product_category_name = p.product_category_name
WHERE o.order_status IN ('shipped', 'approved', 'delivered')
"""

_STATE = """customer_id, order_status, order_purchase_timestamp, order_approved_at,
  order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date"""

ORDER_VERSION_HISTORY_SQL = f"""
WITH landing AS (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id, ingested_at
    ORDER BY {_STATE.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST) = 1),
state AS (SELECT *, row({_STATE}) AS s, lag(row({_STATE})) OVER w AS before, row_number() OVER w AS n
          FROM landing WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at))
SELECT order_id, {_STATE}, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY order_id ORDER BY ingested_at) AS valid_to
FROM state WHERE n = 1 OR s IS DISTINCT FROM before
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM raw_order_items),
total AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1),
pair AS (SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS orders
         FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_id_a, product_id_b, orders,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pair JOIN total a ON a.product_id = product_id_a JOIN total b ON b.product_id = product_id_b
"""

ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH items AS (
  SELECT order_id, sum(coalesce(round(price * 100), 0) + coalesce(round(freight_value * 100), 0)) AS cents
  FROM (SELECT DISTINCT * FROM raw_order_items) GROUP BY 1),
payments AS (
  SELECT order_id, sum(coalesce(round(payment_value * 100), 0)) AS cents
  FROM (SELECT DISTINCT * FROM raw_order_payments) GROUP BY 1),
both_sides AS (
  SELECT coalesce(i.order_id, p.order_id) AS order_id,
         CAST(coalesce(i.cents, 0) AS DECIMAL(18, 0)) AS owed, CAST(coalesce(p.cents, 0) AS DECIMAL(18, 0)) AS paid
  FROM items i FULL JOIN payments p ON i.order_id = p.order_id)
SELECT order_id, CAST(owed * 0.01 AS DECIMAL(18, 2)) AS items_total, CAST(paid * 0.01 AS DECIMAL(18, 2)) AS paid_total,
       CAST((paid - owed) * 0.01 AS DECIMAL(18, 2)) AS difference
FROM both_sides WHERE owed != paid
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH purchase AS (
  SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_date) AS month
  FROM ({INT_ORDERS_JOIN_CUSTOMERS_SQL}) WHERE order_purchase_date IS NOT NULL),
started AS (SELECT person, min(month) AS cohort FROM purchase GROUP BY 1),
size AS (SELECT cohort, count(*) AS n FROM started GROUP BY 1)
SELECT CAST(s.cohort AS DATE) AS cohort_month,
       CAST(date_diff('month', s.cohort, p.month) AS INTEGER) AS months_since,
       any_value(size.n) AS cohort_size, count(*) AS persons, count(*) / any_value(size.n) AS retention
FROM purchase p JOIN started s USING (person) JOIN size ON size.cohort = s.cohort
GROUP BY 1, 2
"""

RELATIONSHIP_CHECKS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{r.name}' AS relation, count(*) AS checked_rows,
       count(*) FILTER (WHERE NOT found) AS orphan_rows,
       count(DISTINCT key) FILTER (WHERE NOT found) AS orphan_keys
FROM (SELECT {r.column} AS key, {r.column} IN (SELECT {r.column} FROM {r.parent} WHERE {r.column} IS NOT NULL) AS found
      FROM {r.table} WHERE {r.column} IS NOT NULL)"""
    for r in RELATIONS
)


def column_profile_sql(columns: dict[str, list[str]]) -> str:
    """Rows, nulls and distinct values of the named columns of each table."""
    return "\nUNION ALL\n".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count FROM {table}"""
        for table in MARKETPLACE_TABLES
        for column in columns[table]
    )
