"""DuckDB SQL stating what the sales reports return, used by the tests."""

from sparkelt.plans.marketplace_sql import FACT_ORDER_ITEMS_SQL
from sparkelt.plans.orders_sql import LATEST_ORDER_STATE_SQL

_MONTH = """CAST(date_trunc('month', timezone('America/Sao_Paulo',
  timezone('UTC', CAST(o.order_purchase_timestamp AS TIMESTAMP)))) AS DATE)"""

ORDER_ITEM_REVENUE_BY_CATEGORY_SQL = f"""
SELECT {_MONTH} AS purchase_month, coalesce(n.product_category_name_english, p.product_category_name) AS category,
       count(*) AS items, sum(coalesce(i.price, 0)) AS revenue, sum(coalesce(i.freight_value, 0)) AS freight
FROM (SELECT DISTINCT * FROM raw_order_items) i
JOIN ({LATEST_ORDER_STATE_SQL}) o ON o.order_id = i.order_id AND o.order_status IN ('shipped', 'approved', 'delivered')
LEFT JOIN raw_products p ON p.product_id = i.product_id
LEFT JOIN raw_category_names n ON n.product_category_name = p.product_category_name
GROUP BY 1, 2
"""

SELLER_DELIVERY_PERFORMANCE_SQL = f"""
WITH delivered AS (
  SELECT order_id, CAST(order_purchase_timestamp AS TIMESTAMP) AS bought,
         CAST(order_delivered_customer_date AS TIMESTAMP) AS arrived,
         CAST(order_estimated_delivery_date AS TIMESTAMP) AS promised
  FROM ({LATEST_ORDER_STATE_SQL}) WHERE order_status = 'delivered'),
pair AS (
  SELECT DISTINCT d.*, s.seller_state FROM raw_order_items i
  JOIN delivered d ON d.order_id = i.order_id AND bought IS NOT NULL AND arrived IS NOT NULL
  JOIN raw_sellers s ON s.seller_id = i.seller_id)
SELECT seller_state, count(*) AS orders, avg(epoch(arrived - bought) / 86400) AS avg_lead_days,
       count(*) FILTER (WHERE promised IS NULL OR arrived <= promised) AS on_time_orders,
       count(*) FILTER (WHERE promised IS NULL OR arrived <= promised) / count(*) AS on_time_share
FROM pair GROUP BY 1
"""

PAYMENT_MIX_BY_MONTH_SQL = f"""
SELECT {_MONTH} AS purchase_month, p.payment_type, count(*) AS payments, count(DISTINCT p.order_id) AS orders,
       sum(p.payment_value) AS total_value, avg(p.payment_installments) AS avg_installments
FROM (SELECT DISTINCT * FROM raw_order_payments) p
LEFT JOIN ({LATEST_ORDER_STATE_SQL}) o ON o.order_id = p.order_id
GROUP BY 1, 2
"""

REVIEW_SCORE_BY_DELIVERY_DELAY_SQL = f"""
WITH delivered AS (
  SELECT order_id, epoch(CAST(order_delivered_customer_date AS TIMESTAMP)) - epoch(CAST(order_estimated_delivery_date AS TIMESTAMP)) AS late
  FROM ({LATEST_ORDER_STATE_SQL}) WHERE order_status = 'delivered'),
review AS (
  SELECT CAST(greatest(0, ceil(d.late / 86400)) AS BIGINT) AS days_late, r.review_score
  FROM (SELECT DISTINCT * FROM raw_order_reviews) r JOIN delivered d ON d.order_id = r.order_id AND d.late IS NOT NULL)
SELECT days_late, review_score, count(*) AS reviews, count(*) / sum(count(*)) OVER (PARTITION BY days_late) AS share
FROM review GROUP BY 1, 2
"""

CUSTOMER_VALUE_SCORES_SQL = f"""
WITH person AS (
  SELECT customer_unique_id, max(order_purchase_date) AS last_purchase, count(DISTINCT order_id) AS orders,
         CAST(sum(CAST(round(coalesce(price, 0) * 100) + round(coalesce(freight_value, 0) * 100) AS DECIMAL(18, 0))) * 0.01 AS DECIMAL(18, 2)) AS spend
  FROM ({FACT_ORDER_ITEMS_SQL}) WHERE order_purchase_date IS NOT NULL GROUP BY 1)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM person
"""
