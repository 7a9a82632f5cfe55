"""Order events: validating topic messages, building the event log, and reports over it.

A message is valid when its value is a JSON object holding the six event keys,
its ``event_id`` is UUID text (any case), ``total_value`` is a number or null and
``event_timestamp`` is ISO date-time text or null. Messages are parsed once into
Spark's semi-structured VARIANT type, which tells a missing key from a null one
and a number from a string, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_KEYS = ("event_id", "event_type", "order_id", "customer_id", "total_value", "event_timestamp")
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
LIFECYCLE_TYPES = ("order_placed", "order_shipped", "order_delivered")
MONEY = "decimal(18,4)"

LOG_COLUMNS = ("event_id", "event_type", "order_id", "customer_id", "total_value", "event_timestamp",
               "ingested_at", "kafka_offset", "kafka_partition")


def _field(parsed: Column, key: str) -> Column:
    return F.variant_get(parsed, f"$.{key}", "variant")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages with their typed event fields and ``reject_reason`` (NULL when valid).

    The reason is the first that applies of 'malformed_json', 'missing_key',
    'bad_event_id' and 'bad_value'.
    """
    # An object may repeat a key; the last value counts. Spark rejects such objects by default.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    p = F.try_parse_json(F.col("msg_value"))
    df = messages.withColumn("_p", p)
    p = F.col("_p")
    kind = F.schema_of_variant(p)
    is_object = p.isNotNull() & kind.startswith("OBJECT")
    has_all = F.lit(True)
    for k in EVENT_KEYS:
        has_all = has_all & _field(p, k).isNotNull()
    id_kind = F.schema_of_variant(_field(p, "event_id"))
    id_text = F.try_variant_get(p, "$.event_id", "string")
    good_id = (id_kind == "STRING") & id_text.rlike(UUID_PATTERN)
    value_kind = F.schema_of_variant(_field(p, "total_value"))
    value = F.try_variant_get(p, "$.total_value", MONEY)
    value_ok = (value_kind == "VOID") | (
        (value_kind.startswith("DECIMAL") | value_kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"))
        & value.isNotNull()
    )
    ts_kind = F.schema_of_variant(_field(p, "event_timestamp"))
    ts_text = F.try_variant_get(p, "$.event_timestamp", "string")
    ts = F.regexp_replace(ts_text, "Z$", "").try_cast("timestamp_ntz")
    ts_ok = (ts_kind == "VOID") | ((ts_kind == "STRING") & ts_text.rlike(ISO_TIMESTAMP_PATTERN) & ts.isNotNull())
    reason = (
        F.when(~F.coalesce(is_object, F.lit(False)), F.lit("malformed_json"))
        .when(~has_all, F.lit("missing_key"))
        .when(~F.coalesce(good_id, F.lit(False)), F.lit("bad_event_id"))
        .when(~(F.coalesce(value_ok, F.lit(False)) & F.coalesce(ts_ok, F.lit(False))), F.lit("bad_value"))
    )
    return df.select(
        *messages.columns,
        reason.alias("reject_reason"),
        id_text.alias("raw_event_id"),
        F.lower(id_text).alias("event_id"),
        F.try_variant_get(p, "$.event_type", "string").alias("event_type"),
        F.try_variant_get(p, "$.order_id", "string").alias("order_id"),
        F.try_variant_get(p, "$.customer_id", "string").alias("customer_id"),
        value.alias("total_value"),
        ts.alias("event_timestamp"),
    )


def event_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be stored, with the reason."""
    return decode_messages(messages).where(F.col("reject_reason").isNotNull()).select(
        "msg_partition", "msg_offset", "msg_value", F.col("reject_reason").alias("reason")
    )


def valid_events(messages: DataFrame) -> DataFrame:
    return decode_messages(messages).where(F.col("reject_reason").isNull()).drop("reject_reason")


def first_copies(valid: DataFrame) -> DataFrame:
    """The earliest copy of each event id by (broker time, partition, offset).

    A grouped ``min`` over a struct led by the ordering columns: each task
    keeps one copy per id before the shuffle, so redeliveries cost no shuffle volume.
    """
    payload = ["event_type", "order_id", "customer_id", "total_value", "event_timestamp"]
    best = F.min(F.struct("msg_timestamp", "msg_partition", "msg_offset", *payload)).alias("_c")
    return valid.groupBy("event_id").agg(best).select(
        "event_id", *[F.col(f"_c.{c}").alias(c) for c in payload],
        F.col("_c.msg_offset").alias("kafka_offset"), F.col("_c.msg_partition").alias("kafka_partition"),
        F.col("_c.msg_timestamp").alias("msg_timestamp"),
    )


def to_log_rows(first: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Event-log rows stamped with one ingest time per write."""
    stamp = ingested_at if ingested_at is not None else F.localtimestamp()
    return first.select(
        "event_id", "event_type", "order_id", "customer_id", "total_value", "event_timestamp",
        stamp.alias("ingested_at"), "kafka_offset", "kafka_partition",
    )


def event_log(messages: DataFrame) -> DataFrame:
    """The event log the stream ingest stores when it reads all messages at once, computed in batch."""
    return to_log_rows(first_copies(valid_events(messages)))


def unseen_events(batch: DataFrame, log: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose event id is not yet in ``log``.

    The log's id column is semi-joined against the ids of the batch, which
    Spark broadcasts if they are few, and the ids seen before are then removed
    from the batch.
    """
    ids = batch.select("event_id")
    seen = log.select("event_id").join(ids, "event_id", "left_semi")
    return batch.join(seen, "event_id", "left_anti")


def merge_event_log(log: DataFrame, messages: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """The log plus the first copy of each message event id it has not stored; stored rows never change."""
    new = unseen_events(first_copies(valid_events(messages)), log)
    return log.select(*LOG_COLUMNS).unionByName(to_log_rows(new, ingested_at))


def stg_order_events(log: DataFrame) -> DataFrame:
    """Typed view of the stored event log."""
    return log.select(
        F.lower("event_id").alias("event_id"), "event_type", "order_id", "customer_id",
        F.col("total_value").cast(MONEY).alias("total_value"),
        F.col("event_timestamp").cast("timestamp_ntz").alias("event_timestamp"),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        F.col("kafka_offset").cast("bigint").alias("kafka_offset"),
        F.col("kafka_partition").cast("int").alias("kafka_partition"),
    )


# Reports over the stored log

def event_count(log: DataFrame) -> DataFrame:
    return log.agg(F.count(F.lit(1)).alias("events"))


def events_by_type(log: DataFrame) -> DataFrame:
    return log.groupBy("event_type").agg(F.count(F.lit(1)).alias("total")).orderBy(
        F.col("total").desc(), F.col("event_type").asc_nulls_first()
    )


def latest_events(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently ingested events (a top-k: each task keeps only its best ``n``)."""
    return log.orderBy(
        F.col("ingested_at").desc_nulls_last(), F.col("kafka_partition").desc(), F.col("kafka_offset").desc()
    ).limit(n).select("event_id", "event_type", "order_id", "total_value", "ingested_at")


def event_order_funnel(log: DataFrame) -> DataFrame:
    """When each streamed order was placed, shipped and delivered, and hours from placement to shipping."""
    def first(t):
        return F.min(F.when(F.col("event_type") == t, F.col("event_timestamp")))

    per_order = log.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        first("order_placed").alias("placed_at"), first("order_shipped").alias("shipped_at"),
        first("order_delivered").alias("delivered_at"),
        F.max(F.col("event_type") == "order_canceled").alias("canceled"),
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("placed_at"), F.col("shipped_at")) / F.lit(3_600_000_000.0)
    return per_order.select("order_id", "placed_at", "shipped_at", "delivered_at",
                            F.coalesce("canceled", F.lit(False)).alias("canceled"), hours.alias("hours_to_ship"))


def order_timeline(orders: DataFrame, log: DataFrame) -> DataFrame:
    """When each order was placed, shipped and delivered, by the order export or else by its stored events.

    Each step's earliest time in the export counts; where the export has none,
    the earliest event of that type does. Both sides are reduced to a row for
    each order before they meet, and orders that only one side has are kept.
    """
    steps = {"placed_at": "order_purchase_timestamp", "shipped_at": "order_delivered_carrier_date", "delivered_at": "order_delivered_customer_date"}
    exported = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(*[F.min(c).alias(f"export_{step}") for step, c in steps.items()], F.lit(True).alias("in_export"))
    streamed = log.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        *[F.min(F.when(F.col("event_type") == kind, F.col("event_timestamp"))).alias(step) for step, kind in zip(steps, LIFECYCLE_TYPES, strict=True)],
        F.count("*").alias("events"))
    return exported.join(streamed, "order_id", "full").select(
        "order_id", *[F.coalesce(f"export_{step}", step).alias(step) for step in steps],
        F.coalesce("in_export", F.lit(False)).alias("in_export"), F.coalesce("events", F.lit(0)).alias("events"))


def order_reference(fct_orders: DataFrame) -> DataFrame:
    """One row per warehouse order with its smallest customer key, value and status."""
    return fct_orders.groupBy("order_id").agg(
        F.min("customer_sk").alias("customer_sk"), F.min("payment_value").alias("payment_value"),
        F.min("order_status").alias("order_status"),
    )


def event_order_reconciliation(log: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Per streamed order: is the order known, and do every event's person key and value agree?

    The warehouse side is first reduced to one row per order, so the join never multiplies events.
    """
    ref = order_reference(fct_orders).select("order_id", "customer_sk", "payment_value", F.lit(True).alias("_known"))
    joined = log.where(F.col("order_id").isNotNull()).join(ref, "order_id", "left")
    known = F.col("_known").isNotNull()
    c_ok = F.coalesce(F.col("customer_id") == F.col("customer_sk"), F.lit(False))
    v_ok = F.col("total_value").eqNullSafe(F.col("payment_value"))
    return joined.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.max(known).alias("order_known"),
        F.when(F.max(known), F.min(c_ok)).alias("customer_matches"),
        F.when(F.max(known), F.min(v_ok)).alias("value_matches"),
    )


def event_lateness(messages: DataFrame) -> DataFrame:
    """How late stored events reached the broker, per event type, by the copy of each that is stored."""
    late = F.timestamp_diff("MICROSECOND", F.col("event_timestamp"), F.col("msg_timestamp")) / F.lit(1_000_000.0)
    return first_copies(valid_events(messages)).withColumn("_late", late).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("_late") > 3600).alias("late_events"),
        F.max("_late").alias("max_lateness_seconds"),
    )


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Event ids carried by more than one valid message, with copy counts and disagreement."""
    valid = valid_events(messages)
    return valid.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.coalesce(F.col("total_value").cast("string"), F.lit("\u0000"))).alias("distinct_values"),
        F.count_if(F.col("raw_event_id") != F.lower("raw_event_id")).alias("upper_case_copies"),
    ).where(F.col("copies") > 1)


def order_lifecycle_events(fct_orders: DataFrame, at: Column) -> DataFrame:
    """Three lifecycle events per warehouse order, with ids hashed from order and type.

    Hashing makes the ids repeatable, so a task retry or a rerun publishes the
    same events. An order's rows are first reduced to one (smallest values).
    """
    orders = order_reference(fct_orders)
    types = F.array(*[F.lit(t) for t in LIFECYCLE_TYPES])
    exploded = orders.select("order_id", "customer_sk", "payment_value", F.explode(types).alias("event_type"))
    h = F.md5(F.concat_ws("-", F.col("order_id"), F.col("event_type")))
    uuid_text = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                            F.substring(h, 17, 4), F.substring(h, 21, 12))
    return exploded.select(
        uuid_text.alias("event_id"), "event_type", "order_id", F.col("customer_sk").alias("customer_id"),
        F.col("payment_value").cast(MONEY).alias("total_value"), at.cast("timestamp_ntz").alias("event_timestamp"),
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Events plus ``value``: the JSON message with all six keys, nulls written, microsecond ISO times."""
    body = F.struct(
        "event_id", "event_type", "order_id", "customer_id", F.col("total_value"),
        F.date_format("event_timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("event_timestamp"),
    )
    return events.withColumn("value", F.to_json(body, {"ignoreNullFields": "false"}))
