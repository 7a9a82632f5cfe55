"""Reference SQL for the analytical queries, for checking the DataFrame code with DuckDB."""

from __future__ import annotations

from martlake.operators.warehouse_sql import WAREHOUSE_CTES

ANALYTICS_CTES = WAREHOUSE_CTES + """,
person_orders AS (
  SELECT order_id, min(customer_unique_id) AS customer_unique_id, min(order_purchase_timestamp) AS purchased_at
  FROM int_orders GROUP BY order_id),
distinct_payments AS (
  SELECT order_id, payment_sequential, min(payment_type) AS payment_type,
         min(payment_installments) AS payment_installments, min(payment_value) AS payment_value
  FROM stg_order_payments GROUP BY order_id, payment_sequential),
review_pairs AS (
  SELECT review_id, order_id, min(review_score) AS review_score, min(review_creation_date) AS review_creation_date,
         min(review_answer_timestamp) AS review_answer_timestamp
  FROM stg_reviews GROUP BY review_id, order_id),
orders_once AS (
  SELECT order_id, min(customer_id) AS customer_id, min(order_status) AS order_status,
         min(order_purchase_timestamp) AS order_purchase_timestamp,
         min(order_delivered_customer_date) AS order_delivered_customer_date,
         min(order_estimated_delivery_date) AS order_estimated_delivery_date
  FROM stg_orders GROUP BY order_id),
customer_places AS (
  SELECT customer_id, min(customer_zip_code_prefix) AS customer_zip, min(customer_state) AS customer_state
  FROM stg_customers GROUP BY customer_id),
seller_places AS (
  SELECT seller_id, min(seller_zip_code_prefix) AS seller_zip, min(seller_state) AS seller_state
  FROM stg_sellers GROUP BY seller_id),
zip_centroids AS (
  SELECT c.zip_code_prefix, c.points, c.lat, c.lng, s.state FROM (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS points, avg(geolocation_lat) AS lat,
           avg(geolocation_lng) AS lng
    FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM stg_geolocations)
    GROUP BY 1) c
  LEFT JOIN (
    SELECT zip_code_prefix, state FROM (
      SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_state AS state,
             row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY count(*) DESC,
                                geolocation_state NULLS LAST) AS rn
      FROM stg_geolocations GROUP BY 1, 2) WHERE rn = 1) s
  ON c.zip_code_prefix IS NOT DISTINCT FROM s.zip_code_prefix)
"""


def _q(body: str) -> str:
    return ANALYTICS_CTES + body


CUSTOMER_RFM_SQL = _q("""
SELECT customer_unique_id, max(purchased_at) AS last_purchase,
       CAST(datediff('day', CAST(max(purchased_at) AS DATE), DATE '2019-01-01') AS INTEGER) AS recency_days,
       count(*) AS frequency, CAST(coalesce(sum(paid), 0) AS DECIMAL(20,2)) AS monetary
FROM person_orders LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM distinct_payments GROUP BY 1) p
  USING (order_id)
GROUP BY customer_unique_id""")

COHORT_RETENTION_SQL = _q("""
, months AS (SELECT DISTINCT customer_unique_id, year(purchased_at) * 12 + month(purchased_at) AS m
             FROM person_orders WHERE customer_unique_id IS NOT NULL),
first_m AS (SELECT customer_unique_id, min(m) AS cm FROM months GROUP BY 1),
sizes AS (SELECT cm, count(*) AS cohort_size FROM first_m GROUP BY 1)
SELECT printf('%04d-%02d', (cm - 1) // 12, (cm - 1) % 12 + 1) AS cohort, CAST(m - cm AS INTEGER) AS months_since,
       cohort_size, count(*) AS active
FROM months JOIN first_m USING (customer_unique_id) JOIN sizes USING (cm)
GROUP BY cm, m - cm, cohort_size""")

REPEAT_PURCHASE_RATE_SQL = _q("""
SELECT d.customer_state, count(*) AS people, count(*) FILTER (WHERE n >= 2) AS repeat_people,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM (SELECT customer_unique_id, count(*) AS n FROM person_orders GROUP BY 1) p
JOIN dim_customers d ON p.customer_unique_id = d.customer_unique_id
GROUP BY d.customer_state""")

CUSTOMER_MULTI_ADDRESS_SQL = _q("""
SELECT customer_unique_id, count(DISTINCT customer_id) AS accounts,
       count(DISTINCT (customer_zip_code_prefix, customer_city, customer_state)) AS addresses,
       count(DISTINCT customer_state) AS states
FROM stg_customers GROUP BY customer_unique_id
HAVING count(DISTINCT (customer_zip_code_prefix, customer_city, customer_state)) >= 2""")

ZIP_CENTROIDS_SQL = _q("SELECT * FROM zip_centroids")

FREIGHT_BY_DISTANCE_SQL = _q("""
, located AS (
  SELECT i.freight_value,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(s.lat) - radians(c.lat)) / 2), 2)
           + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lng) - radians(c.lng)) / 2), 2)))) AS km
  FROM stg_order_items i JOIN orders_once o USING (order_id)
  LEFT JOIN customer_places cp ON o.customer_id = cp.customer_id
  LEFT JOIN seller_places sp ON i.seller_id = sp.seller_id
  LEFT JOIN zip_centroids c ON cp.customer_zip = c.zip_code_prefix
  LEFT JOIN zip_centroids s ON sp.seller_zip = s.zip_code_prefix)
SELECT CASE WHEN km IS NULL THEN 'unknown' WHEN km < 100 THEN '0-100' WHEN km < 500 THEN '100-500'
            WHEN km < 1000 THEN '500-1000' ELSE '1000+' END AS band,
       count(*) AS items, avg(CAST(freight_value AS DOUBLE)) AS avg_freight, avg(km) AS avg_km
FROM located GROUP BY 1""")

STATE_FLOW_MATRIX_SQL = _q("""
SELECT sp.seller_state, cp.customer_state, count(*) AS items, CAST(sum(i.price) AS DECIMAL(28,4)) AS gmv
FROM stg_order_items i JOIN orders_once o USING (order_id)
JOIN customer_places cp ON o.customer_id = cp.customer_id
JOIN seller_places sp ON i.seller_id = sp.seller_id
GROUP BY 1, 2""")

REVIEW_RESPONSE_TIME_SQL = _q("""
SELECT review_score, count(*) AS reviews,
       avg((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0) AS avg_response_hours,
       max((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0) AS max_response_hours
FROM review_pairs GROUP BY review_score""")

INSTALLMENT_PROFILE_SQL = _q("""
SELECT payment_installments, count(*) AS payments, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value,
       CAST(sum(payment_value) AS DOUBLE) / count(*) AS avg_value
FROM (SELECT order_id, payment_sequential, min(payment_installments) AS payment_installments,
             min(payment_value) AS payment_value
      FROM stg_order_payments WHERE payment_type = 'credit_card' GROUP BY 1, 2)
GROUP BY payment_installments""")

UNTRANSLATED_CATEGORIES_SQL = _q("""
SELECT d.product_category_name, count(*) AS products, CAST(coalesce(sum(n), 0) AS BIGINT) AS items
FROM dim_products d LEFT JOIN (SELECT product_id, count(*) AS n FROM stg_order_items GROUP BY 1) i
  ON d.product_id = i.product_id
WHERE d.product_category_name_english IS NULL
GROUP BY d.product_category_name""")

DELIVERY_SLA_BY_STATE_SQL = _q("""
SELECT cp.customer_state, count(*) AS orders,
       count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE))
         AS late_orders,
       count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE))
         / count(*) AS late_rate
FROM orders_once o JOIN customer_places cp ON o.customer_id = cp.customer_id
WHERE o.order_delivered_customer_date IS NOT NULL
GROUP BY cp.customer_state""")

SELLER_LATE_RATE_SQL = _q("""
SELECT i.seller_id, count(*) AS orders,
       count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE))
         AS late_orders,
       count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE))
         / count(*) AS late_rate
FROM (SELECT DISTINCT seller_id, order_id FROM stg_order_items WHERE seller_id IS NOT NULL) i
JOIN orders_once o ON i.order_id = o.order_id
WHERE o.order_delivered_customer_date IS NOT NULL
GROUP BY i.seller_id""")

REVIEW_SCORE_BY_DELAY_SQL = _q("""
SELECT CASE WHEN delay IS NULL THEN 'not_delivered' WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on_time'
            WHEN delay <= 3 THEN '1-3' WHEN delay <= 7 THEN '4-7' ELSE '8+' END AS delay_bucket,
       count(*) AS reviews, avg(review_score) AS avg_score
FROM review_pairs r JOIN (
  SELECT order_id, datediff('day', CAST(order_estimated_delivery_date AS DATE),
                            CAST(order_delivered_customer_date AS DATE)) AS delay FROM orders_once) o
  ON r.order_id = o.order_id
GROUP BY 1""")

ORDER_VALUE_RECONCILIATION_SQL = _q("""
, item_totals AS (
  SELECT order_id, CAST(sum(cost) AS DECIMAL(28,4)) AS items_total
  FROM (SELECT order_id, order_item_id, min(price + freight_value) AS cost FROM stg_order_items GROUP BY 1, 2)
  GROUP BY 1),
paid AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS paid_total FROM distinct_payments GROUP BY 1)
SELECT coalesce(i.order_id, p.order_id) AS order_id, items_total, paid_total,
       CAST(paid_total - items_total AS DECIMAL(29,4)) AS difference,
       CASE WHEN items_total IS NULL THEN 'no_items' WHEN paid_total IS NULL THEN 'no_payment'
            WHEN abs(paid_total - items_total) <= 0.01 THEN 'match' ELSE 'mismatch' END AS status
FROM item_totals i FULL OUTER JOIN paid p ON i.order_id = p.order_id""")

FREIGHT_SHARE_BY_CATEGORY_SQL = _q("""
SELECT product_category_name, count(*) AS items, CAST(sum(price) AS DECIMAL(28,4)) AS price,
       CAST(sum(freight_value) AS DECIMAL(28,4)) AS freight,
       CASE WHEN CAST(sum(price) AS DOUBLE) + CAST(sum(freight_value) AS DOUBLE) <> 0
            THEN CAST(sum(freight_value) AS DOUBLE) / (CAST(sum(price) AS DOUBLE) + CAST(sum(freight_value) AS DOUBLE))
       END AS freight_share
FROM mart_sales_performance GROUP BY product_category_name""")

TOP_PRODUCTS_PER_CATEGORY_SQL = _q("""
SELECT product_category_name, CAST(rank AS INTEGER) AS rank, product_id, revenue, items FROM (
  SELECT p.product_category_name, i.product_id, i.revenue, i.items,
         row_number() OVER (PARTITION BY p.product_category_name ORDER BY i.revenue DESC, i.product_id) AS rank
  FROM (SELECT product_id, CAST(sum(price) AS DECIMAL(28,4)) AS revenue, count(*) AS items
        FROM stg_order_items GROUP BY product_id) i
  JOIN stg_products p ON i.product_id = p.product_id)
WHERE rank <= 3""")

GMV_ROLLUP_SQL = _q("""
SELECT year(date_day)::INTEGER AS year, quarter(date_day)::INTEGER AS quarter, month(date_day)::INTEGER AS month,
       count(*) AS orders, CAST(sum(payment_value) AS DECIMAL(30,2)) AS payment_total
FROM mart_orders GROUP BY ROLLUP (year(date_day), quarter(date_day), month(date_day))""")

DAILY_ORDERS_MOVING_AVERAGE_SQL = _q("""
, daily AS (SELECT date_day, count(DISTINCT order_sk) AS orders FROM mart_orders GROUP BY date_day)
SELECT d.date_day, d.orders,
       (SELECT sum(e.orders) FROM daily e WHERE e.date_day BETWEEN d.date_day - INTERVAL 6 DAY AND d.date_day) / 7.0
         AS orders_7d_avg
FROM daily d""")

MONTHLY_GMV_BY_CATEGORY_SQL = _q("""
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, p.product_category_name, count(*) AS items,
       CAST(sum(i.price) AS DECIMAL(28,4)) AS gmv, CAST(sum(i.freight_value) AS DECIMAL(28,4)) AS freight
FROM stg_order_items i JOIN orders_once o ON i.order_id = o.order_id
LEFT JOIN stg_products p ON i.product_id = p.product_id
GROUP BY 1, 2""")

CATEGORY_PAIR_RULES_SQL = _q("""
, basket AS (SELECT DISTINCT i.order_id, p.product_category_name AS category
             FROM stg_order_items i JOIN stg_products p ON i.product_id = p.product_id
             WHERE p.product_category_name IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM basket),
single AS (SELECT category, count(*) AS c FROM basket GROUP BY 1),
pairs AS (SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_both
          FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.category < b.category
          GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT category_a, category_b, orders_both, orders_both / n.n AS support, orders_both / sa.c AS confidence,
       (orders_both / n.n) / ((sa.c / n.n) * (sb.c / n.n)) AS lift
FROM pairs, n, single sa, single sb WHERE sa.category = category_a AND sb.category = category_b""")

FREQUENT_PRODUCTS_SQL = _q("""
SELECT product_id, count(*) AS items_estimate FROM stg_order_items WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(*) >= 0.005 * (SELECT count(*) FROM stg_order_items)""")

# Accents are taken off for the comparison by DuckDB's own function, which agrees for the letters of place names.
STANDARD_LOCATIONS_SQL = _q(r"""
, entities AS (
  SELECT 'customer' AS entity, customer_id AS entity_id, customer_zip_code_prefix AS zip, customer_city AS own, customer_state AS state FROM stg_customers
  UNION ALL SELECT 'seller', seller_id, seller_zip_code_prefix, seller_city, seller_state FROM stg_sellers),
named AS (
  SELECT geolocation_zip_code_prefix AS zip,
         nullif(trim(regexp_replace(lower(strip_accents(split_part(geolocation_city, '/', 1))), '[ \t\r\n]+', ' ', 'g')), '') AS city
  FROM stg_geolocations),
usual AS (
  SELECT zip, city FROM (SELECT zip, city, row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, city) AS place
                         FROM named WHERE city IS NOT NULL GROUP BY zip, city) WHERE place = 1)
SELECT entity, entity_id, e.zip AS zip_code_prefix,
       coalesce(u.city, nullif(trim(regexp_replace(lower(strip_accents(split_part(own, '/', 1))), '[ \t\r\n]+', ' ', 'g')), '')) AS city, state
FROM entities e LEFT JOIN usual u ON e.zip = u.zip""")

CUSTOMER_ADDRESS_HISTORY_SQL = _q("""
, seen AS (
  SELECT DISTINCT o.customer_unique_id AS person, o.customer_id, o.order_purchase_timestamp AS since,
         c.customer_zip_code_prefix AS zip, c.customer_city AS city, c.customer_state AS state
  FROM int_orders o JOIN stg_customers c ON o.customer_id = c.customer_id),
steps AS (
  SELECT *, row_number() OVER w AS place, lag(zip) OVER w AS before FROM seen WINDOW w AS (PARTITION BY person ORDER BY since, customer_id)),
moves AS (SELECT * FROM steps WHERE place = 1 OR zip IS DISTINCT FROM before)
SELECT person AS customer_unique_id, CAST(row_number() OVER w AS INTEGER) AS period, zip AS customer_zip_code_prefix, city AS customer_city,
       state AS customer_state, since AS valid_from, lead(since) OVER w AS valid_to
FROM moves WINDOW w AS (PARTITION BY person ORDER BY since, customer_id)""")

COMPLAINT_WORDS_SQL = _q(r"""
, comments AS (
  SELECT review_id, order_id, coalesce(min(CAST(review_score AS INTEGER)) <= 2, false) AS negative, min(review_comment_message) AS message
  FROM order_reviews WHERE review_comment_message IS NOT NULL GROUP BY review_id, order_id),
filed AS (
  SELECT DISTINCT c.*, p.product_category_name AS category
  FROM comments c JOIN stg_order_items i ON c.order_id = i.order_id JOIN stg_products p ON i.product_id = p.product_id),
totals AS (SELECT category, count(*) FILTER (negative) AS negatives, count(*) FILTER (NOT negative) AS others FROM filed GROUP BY category),
words AS (SELECT category, negative, unnest(list_distinct(regexp_extract_all(lower(message), '[\p{L}\p{M}]+'))) AS word FROM filed)
SELECT category AS product_category_name, word, count(*) FILTER (negative) AS negative_comments,
       count(*) FILTER (negative) / any_value(negatives) AS negative_share, count(*) FILTER (NOT negative) / nullif(any_value(others), 0) AS other_share
FROM words JOIN totals USING (category) GROUP BY category, word HAVING count(*) FILTER (negative) > 0""")
