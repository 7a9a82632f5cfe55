"""Streaming views over the stored event log.

The ingest stream writes each event once to an append-only log; these
streams read that log as a file stream, so they need no deduplication state of
their own. Aggregates keyed by time bucket are bounded by the calendar and run
in complete mode; per-order state runs in update mode and each trigger appends
only the changed keys, tagged with the batch id, to a result folder, where a
reader takes the latest row per key. Now and then the latest rows are published
as a snapshot, so that a reader needs only that and the changes after it. State
is kept in RocksDB, on disk, so all keys ever seen need not fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.sources.schemas import ARRIVED_EVENT_SCHEMA
from martlake.sources.tables import TableStore

BATCH_COL = "_batch"
LIFECYCLE_PRIORITY = {"order_delivered": 3, "order_shipped": 2, "order_placed": 1}
EPOCH = "1970-01-01 00:00:00"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Triggers of an update stream between two snapshots of its result.
SNAPSHOT_EVERY = 50


def stream_event_log(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ARRIVED_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(log_dir)


def write_changes(df: DataFrame, out_dir: str, checkpoint_dir: str, output_mode: str, trigger: dict | None = None,
                  keys: list[str] | None = None, snapshot_every: int = SNAPSHOT_EVERY):
    """Run a stream whose every trigger appends its output rows, tagged with the batch id, to ``out_dir``.

    With the ``keys`` of an update stream, every ``snapshot_every`` triggers the latest rows are published as a snapshot.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(out_dir)
        if keys and (batch_id + 1) % snapshot_every == 0:
            _snapshots(spark, out_dir).publish("views", "latest", _latest_changes(spark, out_dir, keys))

    return (
        df.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def read_latest(spark: SparkSession, out_dir: str, keys: list[str], complete: bool = False) -> DataFrame:
    """Current result: the last complete snapshot, or the latest row per key of an update stream."""
    if complete:
        changes = spark.read.parquet(out_dir)
        last = changes.agg(F.max(BATCH_COL).alias(BATCH_COL))
        snapshot = changes.join(F.broadcast(last), BATCH_COL, "left_semi").drop(BATCH_COL)
        return snapshot.dropDuplicates(keys)  # a batch that was replayed after a crash is stored twice
    return _latest_changes(spark, out_dir, keys).drop(BATCH_COL)


def _snapshots(spark: SparkSession, out_dir: str) -> TableStore:
    return TableStore(spark, f"{out_dir.rstrip('/')}-snapshots")


def _latest_changes(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The latest row per key with its batch, from the last snapshot and the changes after it."""
    changes, snapshots = spark.read.parquet(out_dir), _snapshots(spark, out_dir)
    if snapshots.current_version("views", "latest"):
        snapshot = snapshots.table("views", "latest")
        last = snapshot.agg(F.coalesce(F.max(BATCH_COL), F.lit(-1))).first()[0]
        changes = changes.where(F.col(BATCH_COL) > last).unionByName(snapshot)  # files of earlier batches are skipped by their statistics
    values = [c for c in changes.columns if c not in keys and c != BATCH_COL]
    latest = F.max_by(F.struct(BATCH_COL, *values), F.col(BATCH_COL)).alias("_v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in (*values, BATCH_COL)])


def hourly_event_counts(log: DataFrame) -> DataFrame:
    """Stored events per event-time hour and type; every event counts in its own hour, however late."""
    w = F.window("event_timestamp", "1 hour")
    return log.where(F.col("event_timestamp").isNotNull()).groupBy(w.alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "events")


def daily_distinct_orders_sketch(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per event date; the sketch is the only state."""
    return log.where(F.col("event_timestamp").isNotNull()).groupBy(
        F.to_date("event_timestamp").alias("event_date")
    ).agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_estimate"))


def placed_value_by_order_day(log: DataFrame) -> DataFrame:
    """Per event date and order: the summed value of its stored placement events."""
    placed = log.where((F.col("event_type") == "order_placed") & F.col("event_timestamp").isNotNull())
    return placed.groupBy(F.to_date("event_timestamp").alias("event_date"), "order_id").agg(
        F.sum("total_value").alias("placed_value")
    )


def placed_value_daily(per_order_day: DataFrame) -> DataFrame:
    """Orders and value per day; events without an order id add their value but no order."""
    return per_order_day.groupBy("event_date").agg(
        F.count("order_id").alias("orders"), F.sum("placed_value").cast("decimal(28,4)").alias("placed_value")
    )


def _priority(event_type: Column) -> Column:
    expr = F.lit(0)
    for t, p in LIFECYCLE_PRIORITY.items():
        expr = F.when(event_type == t, F.lit(p)).otherwise(expr)
    return expr


def _defining_event() -> Column:
    """The event that defines an order's state, as the minimum of one sortable struct.

    The latest event time wins (NULL times last), then delivered over shipped
    over placed over other types, then the smallest event id.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("event_timestamp"))
    rank = F.struct(
        F.col("event_timestamp").isNull().alias("no_time"), (-micros).alias("neg_time"),
        (-_priority(F.col("event_type"))).alias("neg_priority"), F.col("event_id"), F.col("event_type"),
        F.col("event_timestamp"),
    )
    return F.min(rank)


def order_state_changes(log: DataFrame) -> DataFrame:
    """Per order: the event that defines its current state, and how many events it has; the state per order is a single row."""
    return log.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        _defining_event().alias("_s"), F.count(F.lit(1)).alias("events_seen")
    ).select("order_id", F.col("_s.event_type").alias("state"), F.col("_s.event_timestamp").alias("last_event_at"),
             "events_seen")


def order_states_by_arrival(log: DataFrame) -> DataFrame:
    """Per order and day: of the events that reached the broker on that day, the one that defines the order's state.

    Events without an order id share one row a day, which tells that the day had events.
    """
    return log.groupBy("order_id", F.to_date("msg_timestamp").alias("known_on")).agg(_defining_event().alias("event"))


def order_backlog(states: DataFrame) -> DataFrame:
    """Orders in each state at the end of every day, by what was known on that day.

    An order counts one less in the state that it leaves and one more in the
    state that it enters; running sums of these moves give every day's orders.
    Only the moves of a day and state are summed over the calendar, so no task
    meets all orders. A state that no order has on a day has no row.
    """
    states = states.where(F.col("known_on").isNotNull())
    last_day = states.agg(F.max("known_on")).scalar()
    by_day = Window.partitionBy("order_id").orderBy("known_on")
    known = states.where(F.col("order_id").isNotNull()).withColumn("event", F.min("event").over(by_day))
    known = known.withColumn("left", F.lag("event").over(by_day))
    entered = F.struct(F.col("event.event_type").alias("state"), F.lit(1).alias("orders"))
    left = F.when(F.col("left").isNotNull(), F.struct(F.col("left.event_type").alias("state"), F.lit(-1).alias("orders")))
    moves = known.select("known_on", F.inline(F.array_compact(F.array(entered, left)))).groupBy("known_on", "state").agg(F.sum("orders").alias("orders"))
    by_state = Window.partitionBy("state").orderBy("known_on")
    until = F.coalesce(F.date_sub(F.lead("known_on").over(by_state), 1), last_day)
    spans = moves.select("known_on", "state", F.sum("orders").over(by_state).alias("orders"), until.alias("until"))
    return spans.where("orders > 0").select(F.explode(F.sequence("known_on", "until")).alias("day"), "state", "orders")


def shipping_state(log: DataFrame) -> DataFrame:
    """Per order (NULL order included, for the latest time): first shipping and delivery times, latest event time."""
    def first(t):
        return F.min(F.when(F.col("event_type") == t, F.col("event_timestamp")))

    return log.groupBy("order_id").agg(
        first("order_shipped").alias("shipped_at"), first("order_delivered").alias("delivered_at"),
        F.max("event_timestamp").alias("latest_at"),
    )


def shipped_not_delivered(state: DataFrame, days: int = 20) -> DataFrame:
    """Orders shipped at least ``days`` before the latest stored event with no delivery within ``days`` of shipping."""
    latest = state.agg(F.max("latest_at")).scalar()
    window = F.make_dt_interval(F.lit(days))
    return (
        state.where(F.col("order_id").isNotNull() & F.col("shipped_at").isNotNull())
        .where((F.col("shipped_at") <= latest - window)
               & (F.col("delivered_at").isNull() | (F.col("delivered_at") > F.col("shipped_at") + window)))
        .select("order_id", "shipped_at", "delivered_at")
    )


def enrich_events(log: DataFrame, order_status: DataFrame, person_state: DataFrame) -> DataFrame:
    """Each event with its order's warehouse status and its person's state (stream-static left joins)."""
    return log.join(order_status, "order_id", "left").join(
        person_state, log["customer_id"] == person_state["customer_sk"], "left"
    ).select("event_id", "event_type", "order_id", "order_status", "customer_state")
