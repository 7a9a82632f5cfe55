"""Reference SQL for the event queries, for checking the DataFrame code with DuckDB.

``EVENT_CTES`` validates the exported topic, keeps the earliest copy of each
event id as the stored log, and can follow ``WAREHOUSE_CTES`` after a comma.
Queries whose output carries the ingest clock have no reference SQL.
"""

from __future__ import annotations

from martlake.operators.warehouse_sql import WAREHOUSE_CTES

EVENT_CTES = r"""
msg AS (
  SELECT msg_partition, msg_offset, msg_timestamp, msg_value,
         CASE WHEN json_valid(msg_value) THEN msg_value END AS j
  FROM order_event_messages),
decoded AS (
  SELECT *,
    CASE
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed_json'
      WHEN NOT (json_exists(j, '$.event_id') AND json_exists(j, '$.event_type') AND json_exists(j, '$.order_id')
                AND json_exists(j, '$.customer_id') AND json_exists(j, '$.total_value')
                AND json_exists(j, '$.event_timestamp')) THEN 'missing_key'
      WHEN json_type(j, '$.event_id') <> 'VARCHAR'
           OR NOT regexp_matches(json_extract_string(j, '$.event_id'),
                 '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$') THEN 'bad_event_id'
      WHEN json_type(j, '$.total_value') NOT IN ('NULL', 'DOUBLE', 'UBIGINT', 'BIGINT') THEN 'bad_value'
      WHEN json_type(j, '$.event_timestamp') <> 'NULL'
           AND (json_type(j, '$.event_timestamp') <> 'VARCHAR'
                OR NOT regexp_matches(json_extract_string(j, '$.event_timestamp'),
                     '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
                OR try_cast(regexp_replace(json_extract_string(j, '$.event_timestamp'), 'Z$', '') AS TIMESTAMP) IS NULL)
        THEN 'bad_value'
    END AS reason
  FROM msg),
valid_events AS (
  SELECT msg_partition, msg_offset, msg_timestamp,
         json_extract_string(j, '$.event_id') AS raw_event_id,
         lower(json_extract_string(j, '$.event_id')) AS event_id,
         json_extract_string(j, '$.event_type') AS event_type,
         json_extract_string(j, '$.order_id') AS order_id,
         json_extract_string(j, '$.customer_id') AS customer_id,
         CAST(json_extract_string(j, '$.total_value') AS DECIMAL(18,4)) AS total_value,
         CAST(regexp_replace(json_extract_string(j, '$.event_timestamp'), 'Z$', '') AS TIMESTAMP) AS event_timestamp
  FROM decoded WHERE reason IS NULL),
event_log AS (
  SELECT event_id, event_type, order_id, customer_id, total_value, event_timestamp,
         msg_offset AS kafka_offset, msg_partition AS kafka_partition, msg_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY msg_timestamp, msg_partition, msg_offset) AS rn
        FROM valid_events) WHERE rn = 1)
"""


def _events(body: str) -> str:
    return "WITH " + EVENT_CTES + body


def _with_warehouse(body: str) -> str:
    return WAREHOUSE_CTES + "," + EVENT_CTES + body


EVENT_REJECTS_SQL = _events("SELECT msg_partition, msg_offset, msg_value, reason FROM decoded WHERE reason IS NOT NULL")

EVENT_COUNT_SQL = _events("SELECT count(*) AS events FROM event_log")

EVENTS_BY_TYPE_SQL = _events("""
SELECT event_type, count(*) AS total FROM event_log GROUP BY event_type ORDER BY total DESC, event_type NULLS FIRST""")

EVENT_ORDER_FUNNEL_SQL = _events("""
SELECT order_id, placed_at, shipped_at, delivered_at, canceled,
       (epoch_us(shipped_at) - epoch_us(placed_at)) / 3600000000.0 AS hours_to_ship
FROM (SELECT order_id,
             min(event_timestamp) FILTER (WHERE event_type = 'order_placed') AS placed_at,
             min(event_timestamp) FILTER (WHERE event_type = 'order_shipped') AS shipped_at,
             min(event_timestamp) FILTER (WHERE event_type = 'order_delivered') AS delivered_at,
             coalesce(bool_or(event_type = 'order_canceled'), false) AS canceled
      FROM event_log WHERE order_id IS NOT NULL GROUP BY order_id)""")

EVENT_ORDER_RECONCILIATION_SQL = _with_warehouse("""
, ref AS (SELECT order_id, min(customer_sk) AS customer_sk, min(payment_value) AS payment_value
          FROM fct_orders GROUP BY order_id)
SELECT e.order_id, count(*) AS n_events, bool_or(r.order_id IS NOT NULL) AS order_known,
       CASE WHEN bool_or(r.order_id IS NOT NULL) THEN bool_and(coalesce(e.customer_id = r.customer_sk, false)) END
         AS customer_matches,
       CASE WHEN bool_or(r.order_id IS NOT NULL) THEN bool_and(e.total_value IS NOT DISTINCT FROM r.payment_value) END
         AS value_matches
FROM event_log e LEFT JOIN ref r ON e.order_id = r.order_id
WHERE e.order_id IS NOT NULL GROUP BY e.order_id""")

EVENT_LATENESS_SQL = _events("""
SELECT event_type, count(*) AS events,
       count(*) FILTER (WHERE (epoch_us(msg_timestamp) - epoch_us(event_timestamp)) / 1000000.0 > 3600) AS late_events,
       max((epoch_us(msg_timestamp) - epoch_us(event_timestamp)) / 1000000.0) AS max_lateness_seconds
FROM event_log GROUP BY event_type""")

REDELIVERY_REPORT_SQL = _events("""
SELECT event_id, count(*) AS copies, count(DISTINCT coalesce(CAST(total_value AS VARCHAR), '<null>')) AS distinct_values,
       count(*) FILTER (WHERE raw_event_id <> lower(raw_event_id)) AS upper_case_copies
FROM valid_events GROUP BY event_id HAVING count(*) > 1""")

EVENT_COUNTS_HOURLY_STREAM_SQL = _events("""
SELECT date_trunc('hour', event_timestamp) AS window_start,
       date_trunc('hour', event_timestamp) + INTERVAL 1 HOUR AS window_end, event_type, count(*) AS events
FROM event_log WHERE event_timestamp IS NOT NULL GROUP BY 1, 2, 3""")

PLACED_VALUE_DAILY_STREAM_SQL = _events("""
SELECT CAST(event_timestamp AS DATE) AS event_date, count(DISTINCT order_id) AS orders,
       CAST(sum(total_value) AS DECIMAL(28,4)) AS placed_value
FROM event_log WHERE event_type = 'order_placed' AND event_timestamp IS NOT NULL
GROUP BY 1""")

ORDER_STATE_STREAM_SQL = _events("""
SELECT order_id, state, last_event_at, events_seen FROM (
  SELECT order_id, event_type AS state, event_timestamp AS last_event_at, count(*) OVER (PARTITION BY order_id) AS events_seen,
         row_number() OVER (PARTITION BY order_id ORDER BY event_timestamp DESC NULLS LAST,
           CASE event_type WHEN 'order_delivered' THEN 3 WHEN 'order_shipped' THEN 2 WHEN 'order_placed' THEN 1 ELSE 0 END DESC,
           event_id) AS rn
  FROM event_log WHERE order_id IS NOT NULL) WHERE rn = 1""")

ORDER_BACKLOG_STREAM_SQL = _events("""
, days AS (
  SELECT CAST(unnest(generate_series(min(CAST(msg_timestamp AS DATE)), max(CAST(msg_timestamp AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM event_log)
SELECT day, state, count(*) AS orders FROM (
  SELECT day, event_type AS state,
         row_number() OVER (PARTITION BY day, order_id ORDER BY event_timestamp DESC NULLS LAST,
           CASE event_type WHEN 'order_delivered' THEN 3 WHEN 'order_shipped' THEN 2 WHEN 'order_placed' THEN 1 ELSE 0 END DESC,
           event_id) AS rn
  FROM days JOIN event_log ON CAST(msg_timestamp AS DATE) <= day WHERE order_id IS NOT NULL) WHERE rn = 1
GROUP BY day, state""")

SHIPPED_NOT_DELIVERED_ALERTS_SQL = _events("""
, per_order AS (
  SELECT order_id, min(event_timestamp) FILTER (WHERE event_type = 'order_shipped') AS shipped_at,
         min(event_timestamp) FILTER (WHERE event_type = 'order_delivered') AS delivered_at
  FROM event_log WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, shipped_at, delivered_at FROM per_order
WHERE shipped_at <= (SELECT max(event_timestamp) FROM event_log) - INTERVAL 20 DAY
  AND (delivered_at IS NULL OR delivered_at > shipped_at + INTERVAL 20 DAY)""")

EVENT_ENRICHMENT_STREAM_SQL = _with_warehouse("""
SELECT e.event_id, e.event_type, e.order_id, s.order_status, d.customer_state
FROM event_log e
LEFT JOIN (SELECT order_id, min(order_status) AS order_status FROM fct_orders GROUP BY order_id) s ON e.order_id = s.order_id
LEFT JOIN dim_customers d ON e.customer_id = d.customer_sk""")
