"""Keeping staging current from streamed source rows.

Orders and their lines (or users and their profiles) arrive as two unbounded
streams, in any order relative to each other. Each micro-batch's source rows are
kept as a table beside staging, so a line may arrive before its order and a
profile before its user; nothing is dropped as late and no watermark closes a
key. For every key that a micro-batch touches, its rows and the kept earlier
ones together are the key's complete current rows.

A ``foreachBatch`` sink flattens those rows with the static lookup tables,
reduces them exactly as the batch staging does, and replaces the touched keys'
rows in staging. Staging is held as one part per month, so a micro-batch
rewrites only the months it touches. Each commit records its epoch, so a
micro-batch replayed after a failure is recognised: its kept rows are replaced by
the same rows, and its staging commit isn't repeated. With the checkpointed
source offsets, a restart resumes without loss or double counting. After both
streams are consumed, staging equals staging built in one batch from the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumbung.functions.calendar import JAKARTA
from lumbung.operators.dedup import keep_greatest
from lumbung.operators.lookups import checked_broadcast
from lumbung.plans.extract import flatten_orders, flatten_users
from lumbung.plans.reports import DAILY_SALES_BY_LOCAL_DAY_SQL
from lumbung.plans.staging import ORDER_STAGING_SQL, USER_STAGING_SQL, reduce_order_rows, reduce_user_rows
from lumbung.sources.schemas import ORDER_STAGING, SOURCE_SCHEMAS, USER_STAGING
from lumbung.sources.store import VersionedStore
from lumbung.session import new_run_dir
from lumbung.sources.tables import Sources, load_sources
from lumbung.streaming.sales import DAILY_PART, daily_sales_updater

ORDER_FIELDS = [f.name for f in SOURCE_SCHEMAS["shop_orders"].fields if f.name != "id"]
LINE_FIELDS = [f.name for f in SOURCE_SCHEMAS["order_lines"].fields if f.name != "order_id"]

EPOCH = "epoch"
BATCH_BYTES = 1 << 30  # of each table's files that one micro-batch takes, at least one file


def read_stream(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = 1) -> DataFrame:
    """A source table read as an unbounded stream of Parquet files with its declared schema.

    A micro-batch takes ``files_per_trigger`` files, or with None as many as BATCH_BYTES holds.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(SOURCE_SCHEMAS[table]).option(*limit).parquet(path)


def table_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A table of a source folder as a stream, whether it is one file or a folder of files.

    A stream takes a folder or a pattern, but not the path of a single file. The
    pattern here matches the table's own name only.
    """
    return read_stream(spark, f"{source_dir}/{table}.parque[t]", table, files_per_trigger=None)


def order_events(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and lines as one stream; a row has the fields of an order, or those of a line."""
    o = orders.withColumnRenamed("id", "order_id").withColumns({"kind": F.lit("order"), "has_line": F.lit(False)})
    l_ = lines.withColumns({"kind": F.lit("line"), "has_line": F.lit(True)})
    return o.unionByName(l_, allowMissingColumns=True)


def user_events(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users and profiles as one stream; a row has one of both."""
    u = users.select(F.struct(*users.columns).alias("user"))
    return u.unionByName(profiles.select(F.struct(*profiles.columns).alias("profile")), allowMissingColumns=True)


def _typed(schema: T.StructType, rename=None) -> list:
    rename = rename or {}
    return [F.col(rename.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]


def _current_rows(
    spark: SparkSession, staging_root: str, epoch: int, headers: DataFrame, rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Keep a micro-batch's headers (by id) and rows (by ``key``); returns all kept ones of the ids that it touches.

    A header that was sent again counts as it came last. Rows have the epoch that
    they came with. A replayed epoch replaces what it kept before.
    """
    store = VersionedStore(spark, f"{staging_root}/_arrived")
    arrived = {"headers": headers.withColumn(EPOCH, F.lit(epoch)), "rows": rows.withColumn(EPOCH, F.lit(epoch))}
    store.publish({f"{name}-{epoch}": df for name, df in arrived.items()})
    snapshot = store.snapshot()
    new = {name: store.read(f"{name}-{epoch}", df.schema, snapshot) for name, df in arrived.items()}
    earlier = {name: [part for part in snapshot if part.startswith(f"{name}-") and part != f"{name}-{epoch}"] for name in new}
    if earlier["headers"]:
        touched = new["headers"].select(F.col("id").alias("touched")).union(new["rows"].select(key))
        low, high = touched.agg(F.min("touched"), F.max("touched")).first()
        touched = checked_broadcast(touched.distinct())
        for name, column in (("headers", "id"), ("rows", key)):
            # The range lets Parquet skip most rows where new ids lie close together.
            old = store.read_parts(earlier[name], new[name].schema, snapshot).where(F.col(column).between(low, high))
            new[name] = new[name].unionByName(old.join(touched, F.col(column) == F.col("touched"), "left_semi"))
    columns = [c for c in new["headers"].columns if c not in ("id", EPOCH)]
    return keep_greatest(new["headers"], ["id"], [EPOCH, *columns], headers.columns), new["rows"]


def _replace_keys(
    spark: SparkSession, store: VersionedStore, fresh: DataFrame, headers: DataFrame, key: str, day: str, schema: T.StructType, epoch: int
) -> None:
    """Replace every staged row of the ``headers``' keys by those in ``fresh``, within the months they fall in."""
    old, snapshot = None, store.snapshot()
    if snapshot:
        month = F.date_format(JAKARTA.local_date(F.col("created_at")), "yyyy-MM")
        touched = sorted(r[0] for r in headers.select(month.alias("m")).distinct().collect())
        old = store.read_parts(touched, schema, snapshot)
    if old is not None:
        # The touched ids of one micro-batch are mostly few: broadcast them (after a
        # size check) so the untouched rows of old staging are not shuffled.
        keys = checked_broadcast(headers.select(F.col("id").alias(key)))
        fresh = old.join(keys, key, "left_anti").select(*schema.fieldNames()).unionByName(fresh)
    store.publish_split(fresh.withColumn("month", F.date_format(day, "yyyy-MM")), "month", None, info={"epoch": epoch})


def _already_done(store: VersionedStore, epoch: int) -> bool:
    info = store.latest_info()
    return bool(info) and info.get("epoch", -1) >= epoch


def order_staging_sink(
    spark: SparkSession,
    lookups: Sources,
    staging_root: str,
    on_commit: Callable[[SparkSession, DataFrame, int], None] | None = None,
):
    """The foreachBatch function that merges arrived orders and lines into order staging.

    ``on_commit`` gets the touched orders' local days, as a column ``tanggal``.
    """
    store = VersionedStore(spark, staging_root)

    def sink(batch: DataFrame, epoch: int) -> None:
        staged = _already_done(store, epoch)
        if staged and on_commit is None:
            return
        orders = batch.where("kind <> 'line'").select(*_typed(SOURCE_SCHEMAS["shop_orders"], {"id": "order_id"}))
        lines = batch.where("has_line").select(*_typed(SOURCE_SCHEMAS["order_lines"]))
        orders, lines = _current_rows(spark, staging_root, epoch, orders, lines, "order_id")
        orders = orders.where("created_at is not null")
        # A replayed epoch that reached staging before a stop only redoes
        # the follow-up step, which checks its own epoch.
        if not staged:
            fresh = reduce_order_rows(flatten_orders(orders, lookups.replace(order_lines=lines)))
            _replace_keys(spark, store, fresh, orders, "order_id", "tanggal", ORDER_STAGING, epoch)
        if on_commit is not None:
            on_commit(spark, orders.select(JAKARTA.local_date(F.col("created_at")).alias("tanggal")).distinct(), epoch)

    return sink


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Arrived profiles, of which one that was sent again replaces the old one.

    They are dealt out by user, so that they need no further shuffle to meet their users.
    """
    ranking = [EPOCH, *(c for c in profiles.columns if c not in ("user_id", "id", EPOCH))]
    return keep_greatest(profiles.repartition("user_id"), ["user_id", "id"], ranking)


def user_staging_sink(spark: SparkSession, lookups: Sources, staging_root: str):
    """The foreachBatch function that merges arrived users and profiles into user staging."""
    store = VersionedStore(spark, staging_root)

    def sink(batch: DataFrame, epoch: int) -> None:
        if _already_done(store, epoch):
            return
        users, profiles = (batch.where(f"{kind} is not null").select(f"{kind}.*") for kind in ("user", "profile"))
        users, profiles = _current_rows(spark, staging_root, epoch, users, profiles, "user_id")
        users = users.where("created_at is not null")
        src = lookups.replace(user_profiles=latest_profiles(profiles))
        fresh = reduce_user_rows(flatten_users(users, src))
        _replace_keys(spark, store, fresh, users, "user_id", "tanggal_regist", USER_STAGING, epoch)

    return sink


def start_order_staging_stream(
    spark: SparkSession,
    orders: DataFrame,
    lines: DataFrame,
    lookups: Sources,
    staging_root: str,
    checkpoint: str,
    on_commit=None,
    available_now: bool = True,
):
    """Start the stream that keeps order staging current; returns the StreamingQuery."""
    writer = order_events(orders, lines).writeStream.foreachBatch(order_staging_sink(spark, lookups, staging_root, on_commit))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_user_staging_stream(
    spark: SparkSession,
    users: DataFrame,
    profiles: DataFrame,
    lookups: Sources,
    staging_root: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the stream that keeps user staging current; returns the StreamingQuery."""
    writer = user_events(users, profiles).writeStream.foreachBatch(user_staging_sink(spark, lookups, staging_root))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _run_order_stream(spark: SparkSession, source_dir: str, label: str, with_sales: bool):
    run = new_run_dir(spark, label)
    orders = table_stream(spark, source_dir, "shop_orders")
    lines = table_stream(spark, source_dir, "order_lines")
    hook = daily_sales_updater(f"{run}/staging", f"{run}/daily_sales") if with_sales else None
    query = start_order_staging_stream(
        spark, orders, lines, load_sources(spark, source_dir), f"{run}/staging", f"{run}/checkpoint", hook
    )
    query.awaitTermination()
    return run


def stream_order_lines_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream orders and lines from a source folder into order staging; returns staging."""
    run = _run_order_stream(spark, source_dir, "order-stream", with_sales=False)
    return VersionedStore(spark, f"{run}/staging").read_parts(None, ORDER_STAGING)


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream orders and lines from a source folder and keep daily sales; returns the sales table."""
    run = _run_order_stream(spark, source_dir, "sales-stream", with_sales=True)
    return VersionedStore(spark, f"{run}/daily_sales").read(DAILY_PART)


def stream_registrations_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream users and profiles from a source folder into user staging; returns staging."""
    run = new_run_dir(spark, "user-stream")
    users = table_stream(spark, source_dir, "app_users")
    profiles = table_stream(spark, source_dir, "user_profiles")
    query = start_user_staging_stream(
        spark, users, profiles, load_sources(spark, source_dir), f"{run}/staging", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return VersionedStore(spark, f"{run}/staging").read_parts(None, USER_STAGING)



# After both streams are consumed, staging equals batch staging of the same rows.
STREAM_ORDER_LINES_TO_STAGING_SQL = ORDER_STAGING_SQL
STREAM_REGISTRATIONS_TO_STAGING_SQL = USER_STAGING_SQL
STREAM_DAILY_SALES_SQL = DAILY_SALES_BY_LOCAL_DAY_SQL
