"""The daily batch job: load the raw tables, build every model, run the checks.

Raw loads and mart builds go through ``TableStore``, so each table is
replaced atomically on its own; a failed or empty load keeps the old table
and stops the run before the build. Checks run after the marts are published; a failing check
fails the run but leaves the marts in place.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions.calendar import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START
from martlake.operators import events, reports
from martlake.plans.quality_suite import QualityGateError, failed_checks, run_quality_suite
from martlake.plans.warehouse import INTERMEDIATE_MODELS, MART_MODELS, STAGING_MODELS, Warehouse
from martlake.sources.csv_files import UnknownLandedFileError, read_landed_csv
from martlake.sources.schemas import RAW_COLUMNS, RAW_TABLES, raw_schema
from martlake.sources.tables import LOAD_LOG_SCHEMA, EmptyLoadError, TableStore

logger = logging.getLogger(__name__)

MODEL_COUNT_SCHEMA = T.StructType([T.StructField("model", T.StringType()), T.StructField("row_count", T.LongType())])
# The marts grouped by dependency level: each level reads only marts of earlier levels.
MART_LEVELS = (
    ("dim_customers", "dim_date", "dim_products", "dim_sellers", "dim_reviews", "dim_geolocations"),
    ("fct_orders", "fct_order_items", "fct_order_payments"),
    ("mart_orders", "mart_sales_performance"),
    ("rpt_cancel_rate", "rpt_delivery_by_state", "rpt_order_status"),
)
PUBLISHED_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])
RUN_LOG_SCHEMA = "run_date date, status string, failed_checks int"


def as_raw_text(df: DataFrame, table: str) -> DataFrame:
    """Bind a landed table's columns by position to the raw all-text schema."""
    names = RAW_COLUMNS[table]
    if len(df.columns) != len(names):
        raise ValueError(f"{table}: expected {len(names)} columns, found {len(df.columns)}")
    return df.select(*[F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(df.columns, names)])


def load_raw_tables(store: TableStore, landed: Mapping[str, DataFrame], run_date: dt.date, stop_on_failure: bool = True,
                    unexpected: Sequence[str] = ()) -> DataFrame:
    """Replace each raw table with its landed rows and log ``(run_date, table_name, row_count)``.

    Every attempt is logged, a failed one too. A table that can't be loaded,
    because its export is missing, ragged or without rows, keeps its old
    contents, and the others are still replaced. With ``stop_on_failure`` the
    first error is then raised, also if there are ``unexpected`` files, which
    name no raw table. A table that has never been loaded is empty.
    """
    log_rows = []
    error: Exception | None = None
    for table in RAW_TABLES:
        try:
            n = store.publish("raw", table, as_raw_text(landed[table], table), allow_empty=False, loaded_on=run_date)
            log_rows.append((run_date, table, n, "loaded"))
        except Exception as exc:  # any failed load is logged and keeps the old table
            log_rows.append((run_date, table, 0 if isinstance(exc, EmptyLoadError) else None, "failed"))
            store.ensure_table("raw", table, raw_schema(table))
            error = error or exc
    log = store.append_log("load_log", log_rows, LOAD_LOG_SCHEMA)
    if unexpected:
        error = error or UnknownLandedFileError(f"landed files name no raw table: {list(unexpected)}")
    if error is not None and stop_on_failure:
        raise error
    return log.select("run_date", "table_name", "row_count")


def build_models(store: TableStore, raw: dict[str, DataFrame], calendar_start: str = DEFAULT_CALENDAR_START,
                 calendar_end: str = DEFAULT_CALENDAR_END,
                 min_month_orders: int = reports.DEFAULT_MIN_MONTH_ORDERS,
                 parallelism: int = 6, run_date: dt.date | None = None) -> tuple[Warehouse, DataFrame]:
    """Register staging and intermediate models as views and publish the marts in dependency order.

    Marts of one dependency level are independent, so they are written by
    concurrent Spark jobs; each published mart is then read back from its
    table by the levels after it, so shared dimensions and facts are computed once.
    """
    spark = store.spark
    w = Warehouse(spark, raw, calendar_start, calendar_end, min_month_orders)
    for name in (*STAGING_MODELS, *INTERMEDIATE_MODELS):
        w.model(name).createOrReplaceTempView(name)
    counts = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for level in MART_LEVELS:
            frames = {name: w.model(name) for name in level}
            written = dict(zip(level, pool.map(lambda n: store.publish("marts", n, frames[n], loaded_on=run_date), level)))
            for name in level:
                w.use_published(name, store.table("marts", name))
            counts.update(written)
    rows = [(name, counts[name]) for name in MART_MODELS]
    return w, spark.createDataFrame(rows, MODEL_COUNT_SCHEMA)


def publish_order_timeline(store: TableStore, orders: DataFrame, event_log: DataFrame) -> DataFrame:
    """Publish the mart ``live_order_timeline``: the last order export completed by the events stored since.

    It can be refreshed as often as new events arrive, without a new export.
    """
    store.publish("marts", "live_order_timeline", events.order_timeline(orders, event_log))
    return store.table("marts", "live_order_timeline")


def refresh_warehouse(spark: SparkSession, landed: Mapping[str, DataFrame], root: str, event_log: DataFrame | None = None,
                      run_date: dt.date | None = None, fail_on_check_failure: bool = True, unexpected: Sequence[str] = ()) -> DataFrame:
    """Load, build, check; returns ``(layer, table_name, row_count)`` of every published table.

    ``event_log`` is the log that the event ingest has stored; its checks are
    not run if it is left out.

    When a load fails, the other raw tables are replaced, the marts stay as
    they were and the load's error is raised (see ``load_raw_tables``, also for
    ``unexpected``). When a check fails, the marts stay published, the outcome is appended to
    ``audit/run_log`` and, with ``fail_on_check_failure``, ``QualityGateError``
    is raised carrying the failed checks.
    """
    run_date = run_date or dt.date.today()
    store = TableStore(spark, root)
    try:
        loads = load_raw_tables(store, landed, run_date, unexpected=unexpected)
    except Exception:
        store.append_log("run_log", [(run_date, "failed_load", None)], RUN_LOG_SCHEMA)
        raise
    raw = {t: store.table("raw", t) for t in RAW_TABLES}
    w, marts = build_models(store, raw, run_date=run_date)
    models = {name: w.model(name) for name in STAGING_MODELS}
    if event_log is not None:
        models["stg_order_events"] = events.stg_order_events(event_log)
    audit_dir = f"{root}/audit/checks/{run_date.isoformat()}-{uuid.uuid4().hex[:12]}"
    summary = run_quality_suite(spark, models, audit_dir)
    failed = failed_checks(summary)
    status = "failed_checks" if failed else "ok"
    store.append_log("run_log", [(run_date, status, len(failed))], RUN_LOG_SCHEMA)
    published = loads.select(F.lit("raw").alias("layer"), "table_name", "row_count").unionByName(
        marts.select(F.lit("marts").alias("layer"), F.col("model").alias("table_name"), "row_count")
    )
    if failed and fail_on_check_failure:
        raise QualityGateError(failed)
    return published


def refresh_from_exports(spark: SparkSession, folders: Mapping[dt.date, str], root: str, event_log: DataFrame | None = None) -> DataFrame:
    """Run the daily job once for each run date, in order, from that day's folder of CSV exports.

    A day that fails, in a load or a check, doesn't keep the next one from
    running; ``audit/run_log`` tells how each went. Returns, for every run date,
    what a new session then finds: layer, table_name, row_count, and loaded_on,
    the run date that wrote what the table holds.
    """
    found = []
    for run_date, folder in sorted(folders.items()):
        landed, unexpected = read_landed_csv(spark, folder)
        try:
            refresh_warehouse(spark, landed, root, event_log, run_date, unexpected=unexpected)
        except Exception as exc:
            logger.warning("run of %s failed: %s", run_date, exc)
        tables = TableStore(spark.newSession(), root).current_tables().collect()  # one row for each table
        found += [(run_date, *table) for table in tables]
    return spark.createDataFrame(found, "run_date date, layer string, table_name string, row_count long, loaded_on date")
