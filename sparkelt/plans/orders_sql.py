"""DuckDB SQL stating what the order and customer reports return, used by the tests."""

from sparkelt.plans.marts_sql import INT_ORDERS_JOIN_CUSTOMERS_SQL

_UTC = "CAST({c} AS TIMESTAMP)"

# Latest raw row per order: greatest ingested_at, then greatest row in
# column order with nulls lowest.
LATEST_ORDER_STATE_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingested_at DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
             order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
             order_delivered_carrier_date DESC NULLS LAST,
             order_delivered_customer_date DESC NULLS LAST,
             order_estimated_delivery_date DESC NULLS LAST) AS rn
  FROM raw_orders)
WHERE rn = 1
"""

# First raw row per order: least ingested_at, then least row, nulls lowest.
FIRST_ORDER_ARRIVAL_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date, ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingested_at, customer_id NULLS FIRST, order_status NULLS FIRST,
             order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST,
             order_delivered_carrier_date NULLS FIRST,
             order_delivered_customer_date NULLS FIRST,
             order_estimated_delivery_date NULLS FIRST) AS rn
  FROM raw_orders)
WHERE rn = 1
"""

ORPHAN_ORDERS_SQL = """
SELECT order_id, customer_id, count(*) AS raw_rows
FROM raw_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
GROUP BY order_id, customer_id
"""

DUPLICATE_ORDER_ROWS_SQL = """
WITH r AS (SELECT order_id, count(*) AS raw_rows,
                  coalesce(list_sort(array_agg(DISTINCT order_status) FILTER (WHERE order_status IS NOT NULL)), []) AS statuses
           FROM raw_orders GROUP BY order_id HAVING count(*) >= 2),
d AS (SELECT order_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY order_id)
SELECT r.order_id, r.raw_rows, d.distinct_rows, r.statuses FROM r JOIN d USING (order_id)
"""

CUSTOMER_ID_CONFLICTS_SQL = """
WITH d AS (SELECT customer_id, count(*) AS variants FROM (SELECT DISTINCT * FROM raw_customers) GROUP BY customer_id HAVING count(*) >= 2)
SELECT d.customer_id, d.variants,
       coalesce(list_sort(array_agg(DISTINCT c.customer_city) FILTER (WHERE c.customer_city IS NOT NULL)), []) AS cities
FROM d JOIN raw_customers c USING (customer_id)
GROUP BY d.customer_id, d.variants
"""

ORDER_STATUS_SPELLINGS_SQL = r"""
SELECT order_status,
       lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS canonical,
       count(*) AS raw_rows,
       coalesce(order_status IN ('shipped', 'approved', 'delivered'), false) AS kept
FROM raw_orders GROUP BY order_status
"""

CITY_NAME_VARIANTS_SQL = r"""
WITH k AS (
  SELECT customer_state, customer_city,
         regexp_replace(regexp_replace(lower(strip_accents(customer_city)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS city_key
  FROM raw_customers WHERE customer_city IS NOT NULL)
SELECT customer_state, city_key, list_sort(array_agg(DISTINCT customer_city)) AS spellings, count(*) AS raw_rows
FROM k GROUP BY customer_state, city_key
HAVING count(DISTINCT customer_city) >= 2
"""

ORDER_TIMELINE_VIOLATIONS_SQL = f"""
WITH cur AS ({LATEST_ORDER_STATE_SQL}),
r AS (
  SELECT order_id, list_filter([
    CASE WHEN {_UTC.format(c='order_approved_at')} < {_UTC.format(c='order_purchase_timestamp')} THEN 'approved_before_purchase' END,
    CASE WHEN {_UTC.format(c='order_delivered_carrier_date')} < {_UTC.format(c='order_approved_at')} THEN 'carrier_before_approved' END,
    CASE WHEN {_UTC.format(c='order_delivered_customer_date')} < {_UTC.format(c='order_delivered_carrier_date')} THEN 'delivered_before_carrier' END,
    CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NULL THEN 'delivered_without_date' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM cur)
SELECT order_id, violations FROM r WHERE len(violations) > 0
"""

_WATERMARKED = """
WITH t AS (SELECT *, CAST(order_purchase_timestamp AS TIMESTAMP) AS p FROM raw_orders),
k AS (SELECT ingested_at, max(p) AS mp FROM t GROUP BY ingested_at),
w AS (SELECT ingested_at,
             max(mp) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 7 DAY AS watermark
      FROM k),
m AS (SELECT t.*, w.watermark FROM t JOIN w USING (ingested_at))
"""

LATE_ORDER_ARRIVALS_SQL = _WATERMARKED + """
SELECT order_id, order_purchase_timestamp, ingested_at, watermark FROM m WHERE p < watermark
"""

HOURLY_PURCHASE_WINDOWS_SQL = _WATERMARKED + """
SELECT time_bucket(INTERVAL 1 HOUR, p) AS window_start,
       time_bucket(INTERVAL 1 HOUR, p) + INTERVAL 1 HOUR AS window_end,
       count(*) AS raw_rows, count(DISTINCT order_id) AS orders
FROM m WHERE p IS NOT NULL AND NOT coalesce(p < watermark, false)
GROUP BY 1, 2
"""

MONTHLY_ORDERS_BY_STATE_SQL = f"""
SELECT CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month, customer_state,
       count(DISTINCT order_id) AS cnt_distinct_order,
       count(DISTINCT customer_unique_id) AS cnt_distinct_customer
FROM ({INT_ORDERS_JOIN_CUSTOMERS_SQL}) j
GROUP BY 1, 2
"""

REPEAT_CUSTOMERS_BY_STATE_SQL = f"""
WITH p AS (SELECT customer_state, customer_unique_id, count(DISTINCT order_id) AS n
           FROM ({INT_ORDERS_JOIN_CUSTOMERS_SQL}) j GROUP BY 1, 2)
SELECT customer_state, count(*) AS persons, count(*) FILTER (WHERE n >= 2) AS repeat_persons
FROM p GROUP BY 1
"""

TOP_CUSTOMERS_BY_ORDERS_SQL = f"""
WITH p AS (SELECT customer_unique_id, count(DISTINCT order_id) AS orders
           FROM ({INT_ORDERS_JOIN_CUSTOMERS_SQL}) j GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, customer_unique_id) AS INTEGER) AS rank,
       customer_unique_id, orders
FROM p ORDER BY orders DESC, customer_unique_id LIMIT 100
"""

_DELIVERED_PAIRS = f"""
WITH cur AS ({LATEST_ORDER_STATE_SQL}),
d AS (SELECT order_id, customer_id,
             (epoch({_UTC.format(c='order_delivered_customer_date')}) - epoch({_UTC.format(c='order_purchase_timestamp')})) / 86400.0 AS lead_days,
             coalesce({_UTC.format(c='order_delivered_customer_date')} > {_UTC.format(c='order_estimated_delivery_date')}, false) AS late
      FROM cur
      WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
        AND order_delivered_customer_date IS NOT NULL),
s AS (SELECT DISTINCT customer_id, customer_state FROM raw_customers),
pairs AS (SELECT d.order_id, s.customer_state, d.lead_days, d.late FROM d JOIN s USING (customer_id))
"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = _DELIVERED_PAIRS + """
SELECT customer_state, count(*) AS orders, avg(lead_days) AS avg_lead_days,
       count(*) FILTER (WHERE late) AS late_orders,
       (count(*) FILTER (WHERE late)) / count(*) AS late_share
FROM pairs GROUP BY customer_state
"""
