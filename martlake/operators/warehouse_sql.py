"""Reference SQL for the warehouse models, for checking the DataFrame code with DuckDB.

``WAREHOUSE_CTES`` defines every staging, intermediate, dimension, fact and
mart model over the raw tables, registered as views under their own names;
each ``*_SQL`` constant selects one model or report from them.
"""

from __future__ import annotations

WAREHOUSE_CTES = r"""
WITH
stg_orders AS (
  SELECT order_id, customer_id, order_status,
         CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
         CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
         CAST(order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_carrier_date,
         CAST(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
         CAST(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date
  FROM shop_orders),
stg_customers AS (
  SELECT customer_id, customer_unique_id, substr(customer_zip_code_prefix, 1, 5) AS customer_zip_code_prefix,
         customer_city, customer_state
  FROM shop_customers),
stg_order_items AS (
  SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id,
         CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_date,
         CAST(price AS DECIMAL(18,4)) AS price, CAST(freight_value AS DECIMAL(18,4)) AS freight_value
  FROM order_items),
stg_order_payments AS (
  SELECT order_id, CAST(payment_sequential AS INTEGER) AS payment_sequential, payment_type,
         CAST(payment_installments AS INTEGER) AS payment_installments,
         CAST(payment_value AS DECIMAL(10,2)) AS payment_value
  FROM order_payments),
stg_products AS (
  SELECT product_id, coalesce(product_category_name, 'produto_sem_nome') AS product_category_name,
         CAST(product_name_lenght AS INTEGER) AS product_name_length,
         CAST(product_description_lenght AS INTEGER) AS product_description_length,
         CAST(product_photos_qty AS INTEGER) AS product_photos_qty,
         CAST(product_weight_g AS INTEGER) AS product_weight_g,
         CAST(product_length_cm AS INTEGER) AS product_length_cm,
         CAST(product_height_cm AS INTEGER) AS product_height_cm,
         CAST(product_width_cm AS INTEGER) AS product_width_cm
  FROM products),
stg_reviews AS (
  SELECT review_id, order_id, CAST(review_score AS INTEGER) AS review_score, review_comment_title,
         review_comment_message, CAST(review_creation_date AS TIMESTAMP) AS review_creation_date,
         CAST(review_answer_timestamp AS TIMESTAMP) AS review_answer_timestamp
  FROM order_reviews),
stg_sellers AS (
  SELECT seller_id, substr(seller_zip_code_prefix, 1, 5) AS seller_zip_code_prefix, seller_city,
         substr(seller_state, 1, 2) AS seller_state
  FROM sellers),
stg_geolocations AS (
  SELECT substr(geolocation_zip_code_prefix, 1, 5) AS geolocation_zip_code_prefix,
         CAST(geolocation_lat AS DOUBLE) AS geolocation_lat, CAST(geolocation_lng AS DOUBLE) AS geolocation_lng,
         geolocation_city, geolocation_state
  FROM geolocation),
stg_product_category AS (
  SELECT product_category_name, product_category_name_english FROM category_translation),
int_orders AS (
  SELECT o.order_id, o.customer_id, c.customer_unique_id, o.order_status, o.order_purchase_timestamp,
         o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
         o.order_estimated_delivery_date
  FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id),
int_orders_metrics AS (
  SELECT *, CASE WHEN order_approved_at <= order_delivered_customer_date
                 THEN (epoch_us(order_delivered_customer_date) - epoch_us(order_approved_at)) / 86400000000.0
            END::DOUBLE AS delivery_days
  FROM stg_orders),
dim_customers AS (
  SELECT md5(coalesce(customer_unique_id, '_dbt_utils_surrogate_key_null_')) AS customer_sk,
         customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY customer_id NULLS LAST) AS rn
        FROM stg_customers) WHERE rn = 1),
dim_date AS (
  SELECT md5(strftime(d, '%Y-%m-%d')) AS date_sk, d AS date_day, year(d)::INTEGER AS year,
         month(d)::INTEGER AS month, quarter(d)::INTEGER AS quarter, rpad(dayname(d), 9, ' ') AS day_of_week,
         dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY))),
dim_products AS (
  SELECT md5(coalesce(p.product_id, '_dbt_utils_surrogate_key_null_')) AS product_sk, p.product_id,
         p.product_category_name, t.product_category_name_english, p.product_weight_g, p.product_length_cm,
         p.product_height_cm, p.product_width_cm
  FROM stg_products p LEFT JOIN stg_product_category t ON p.product_category_name = t.product_category_name),
dim_sellers AS (
  SELECT md5(coalesce(seller_id, '_dbt_utils_surrogate_key_null_')) AS seller_sk, * FROM stg_sellers),
dim_reviews AS (
  SELECT md5(coalesce(review_id, '_dbt_utils_surrogate_key_null_')) AS review_sk, * FROM stg_reviews),
dim_geolocations AS (
  SELECT md5(coalesce(geolocation_zip_code_prefix, '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(CASE WHEN CAST(geolocation_lat AS VARCHAR) LIKE '%e%' THEN rtrim(rtrim(CAST(CAST(geolocation_lat AS DECIMAL(38,20)) AS VARCHAR), '0'), '.') ELSE regexp_replace(CAST(geolocation_lat AS VARCHAR), '\.0$', '') END, '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(CASE WHEN CAST(geolocation_lng AS VARCHAR) LIKE '%e%' THEN rtrim(rtrim(CAST(CAST(geolocation_lng AS DECIMAL(38,20)) AS VARCHAR), '0'), '.') ELSE regexp_replace(CAST(geolocation_lng AS VARCHAR), '\.0$', '') END, '_dbt_utils_surrogate_key_null_'))
           AS geolocation_sk, *
  FROM stg_geolocations),
order_payment_totals AS (
  SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS payment_value
  FROM stg_order_payments GROUP BY order_id),
fct_orders AS (
  SELECT md5(coalesce(io.order_id, '_dbt_utils_surrogate_key_null_')) AS order_sk, dc.customer_sk,
         dd.date_sk, io.order_id, io.order_status, p.payment_value, m.delivery_days
  FROM int_orders io
  JOIN int_orders_metrics m ON io.order_id = m.order_id
  LEFT JOIN order_payment_totals p ON io.order_id = p.order_id
  LEFT JOIN dim_customers dc ON io.customer_unique_id = dc.customer_unique_id
  LEFT JOIN dim_date dd ON CAST(io.order_purchase_timestamp AS DATE) = dd.date_day),
fct_order_items AS (
  SELECT md5(coalesce(i.order_id, '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(CAST(i.order_item_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS order_item_sk,
         md5(coalesce(i.order_id, '_dbt_utils_surrogate_key_null_')) AS order_sk,
         dc.customer_sk, dp.product_sk, ds.seller_sk, dd.date_sk, i.order_id, i.order_item_id, i.price,
         i.freight_value, m.delivery_days
  FROM stg_order_items i
  LEFT JOIN int_orders io ON i.order_id = io.order_id
  LEFT JOIN int_orders_metrics m ON i.order_id = m.order_id
  LEFT JOIN dim_customers dc ON io.customer_unique_id = dc.customer_unique_id
  LEFT JOIN dim_products dp ON i.product_id = dp.product_id
  LEFT JOIN dim_sellers ds ON i.seller_id = ds.seller_id
  LEFT JOIN dim_date dd ON CAST(i.shipping_limit_date AS DATE) = dd.date_day),
fct_order_payments AS (
  SELECT md5(coalesce(p.order_id, '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(CAST(p.payment_sequential AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS order_payment_sk,
         md5(coalesce(p.order_id, '_dbt_utils_surrogate_key_null_')) AS order_sk, dc.customer_sk,
         p.payment_type, p.payment_installments, p.payment_value
  FROM stg_order_payments p
  LEFT JOIN int_orders io ON p.order_id = io.order_id
  JOIN dim_customers dc ON io.customer_unique_id = dc.customer_unique_id),
mart_orders AS (
  SELECT f.order_sk, dc.customer_unique_id, dd.date_day, dc.customer_state, f.order_status, f.payment_value,
         f.delivery_days
  FROM fct_orders f JOIN dim_customers dc ON f.customer_sk = dc.customer_sk
  JOIN dim_date dd ON f.date_sk = dd.date_sk),
mart_sales_performance AS (
  SELECT f.order_sk, dp.product_category_name, f.price, f.freight_value, f.delivery_days
  FROM fct_order_items f JOIN dim_products dp ON f.product_sk = dp.product_sk)
"""


def _select(body: str) -> str:
    return WAREHOUSE_CTES + body


STG_ORDERS_SQL = _select("SELECT * FROM stg_orders")
STG_CUSTOMERS_SQL = _select("SELECT * FROM stg_customers")
STG_ORDER_ITEMS_SQL = _select("SELECT * FROM stg_order_items")
STG_ORDER_PAYMENTS_SQL = _select("SELECT * FROM stg_order_payments")
STG_PRODUCTS_SQL = _select("SELECT * FROM stg_products")
STG_REVIEWS_SQL = _select("SELECT * FROM stg_reviews")
STG_SELLERS_SQL = _select("SELECT * FROM stg_sellers")
STG_GEOLOCATIONS_SQL = _select("SELECT * FROM stg_geolocations")
STG_PRODUCT_CATEGORY_SQL = _select("SELECT * FROM stg_product_category")
INT_ORDERS_SQL = _select("SELECT * FROM int_orders")
INT_ORDERS_METRICS_SQL = _select("SELECT * FROM int_orders_metrics")
DIM_CUSTOMERS_SQL = _select("SELECT * FROM dim_customers")
DIM_DATE_SQL = _select("SELECT * FROM dim_date")
DIM_PRODUCTS_SQL = _select("SELECT * FROM dim_products")
DIM_SELLERS_SQL = _select("SELECT * FROM dim_sellers")
DIM_REVIEWS_SQL = _select("SELECT * FROM dim_reviews")
DIM_GEOLOCATIONS_SQL = _select("SELECT * FROM dim_geolocations")
FCT_ORDERS_SQL = _select("SELECT * FROM fct_orders")
FCT_ORDER_ITEMS_SQL = _select("SELECT * FROM fct_order_items")
FCT_ORDER_PAYMENTS_SQL = _select("SELECT * FROM fct_order_payments")
MART_ORDERS_SQL = _select("SELECT * FROM mart_orders")
MART_SALES_PERFORMANCE_SQL = _select("SELECT * FROM mart_sales_performance")

RPT_CANCEL_RATE_SQL = _select("""
SELECT month_date, total_orders, canceled_orders,
       CAST(round(CAST(canceled_orders AS DECIMAL(20,0)) * 100 / CAST(total_orders AS DECIMAL(20,0)), 2)
            AS DECIMAL(10,2)) AS cancel_rate_pct
FROM (SELECT strftime(date_day, '%Y-%m') AS month_date, count(*) AS total_orders,
             count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders
      FROM mart_orders GROUP BY 1)
WHERE total_orders >= 100 ORDER BY month_date""")

RPT_DELIVERY_BY_STATE_SQL = _select("""
SELECT customer_state, avg(delivery_days) AS avg_delivery_days FROM mart_orders GROUP BY customer_state""")

RPT_ORDER_STATUS_SQL = _select("""
SELECT order_status, count(DISTINCT order_sk) AS count FROM mart_orders GROUP BY order_status""")

SALES_KPIS_SQL = _select("""
SELECT count(DISTINCT order_sk) AS total_orders, CAST(sum(price) AS DECIMAL(28,4)) AS gmv,
       CAST(sum(freight_value) AS DECIMAL(28,4)) AS total_freight_revenue,
       CASE WHEN count(DISTINCT order_sk) > 0 THEN CAST(sum(price) AS DOUBLE) / count(DISTINCT order_sk) END
         AS avg_ticket
FROM mart_sales_performance""")

CATEGORY_PERFORMANCE_SQL = _select("""
SELECT product_category_name, items_sold, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM (SELECT product_category_name, count(*) AS items_sold, CAST(sum(price) AS DECIMAL(28,4)) AS revenue
      FROM mart_sales_performance GROUP BY 1)""")

_REVIEW_SCORE_PER_ORDER = """
order_scores AS (
  SELECT order_id, avg(review_score) AS review_score
  FROM (SELECT DISTINCT review_id, order_id, review_score FROM dim_reviews) GROUP BY order_id)"""

SELLER_PERFORMANCE_SQL = _select(f""",{_REVIEW_SCORE_PER_ORDER},
per_order AS (
  SELECT seller_sk, order_sk, order_id, sum(price) AS gmv FROM fct_order_items
  WHERE seller_sk IS NOT NULL GROUP BY 1, 2, 3),
per_seller AS (
  SELECT seller_sk, CAST(sum(gmv) AS DECIMAL(28,4)) AS gmv, count(DISTINCT order_sk) AS orders,
         avg(s.review_score) AS avg_review_score
  FROM per_order LEFT JOIN order_scores s USING (order_id) GROUP BY seller_sk)
SELECT d.seller_id, p.gmv, p.orders, p.avg_review_score,
       CAST(rank() OVER (ORDER BY p.gmv DESC) AS INTEGER) AS gmv_rank
FROM per_seller p LEFT JOIN (SELECT seller_sk, min(seller_id) AS seller_id FROM dim_sellers GROUP BY 1) d
  USING (seller_sk)""")

PAYMENT_MIX_SQL = _select("""
SELECT payment_type, count(*) AS payments, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value,
       count(*) / sum(count(*)) OVER () AS payment_share,
       count(*) FILTER (WHERE payment_installments > 1) / count(*) AS multi_installment_share
FROM fct_order_payments GROUP BY payment_type""")

ORDER_ITEMS_ENRICHED_SQL = _select(f""",{_REVIEW_SCORE_PER_ORDER}
SELECT f.*, st.order_status, s.review_score
FROM fct_order_items f
LEFT JOIN (SELECT order_sk, min(order_status) AS order_status FROM fct_orders GROUP BY 1) st USING (order_sk)
LEFT JOIN order_scores s ON f.order_id = s.order_id""")
