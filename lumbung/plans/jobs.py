"""The warehouse's scheduled jobs, with dates and folders as arguments.

No job reads a clock: the run date is an explicit local date, and "yesterday"
is the run date minus one day in UTC+7. Each job writes through versioned
stores (see ``lumbung.sources.store``), so a stopped job can simply be run
again: a batch is replaced, staging is never overwritten in place, and a mart
appears all at once or not at all.

Folders:
  landing_root   landed batches, one dataset folder per extract
  staging_root   a staging table (order or user)
  target_root    a mart or side table
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.functions.calendar import JAKARTA, as_date, ntz_literal
from lumbung.operators.merge import MergeScope, append, merge_scope, replace_groups, upsert, upsert_days
from lumbung.plans.extract import order_extract_sql, order_lines_extract, user_extract_sql, users_extract
from lumbung.plans.revisions import MERGE_CHANGED_ORDERS_SQL, ORDERS_CHANGED_AFTER_LANDING_SQL
from lumbung.plans.revisions import Position, changed_order_lines, last_position, latest_states, newer, staged_states
from lumbung.plans.staging import ORDER_STAGING_SQL, order_staging, user_staging
from lumbung.session import new_run_dir
from lumbung.sources import landing
from lumbung.sources.csv import read_csv_table
from lumbung.sources.jdbc import read_by_query, replace_table
from lumbung.sources.schemas import ORDER_KEY, ORDER_STAGING, SOURCE_SCHEMAS, USER_KEY, USER_STAGING
from lumbung.sources.store import VersionedStore
from lumbung.sources.tables import Revisions, Sources, load_revisions, load_sources

STAGING_PART = "all"
ONE_DAY = dt.timedelta(days=1)


def yesterday(run_date) -> dt.date:
    return as_date(run_date) - ONE_DAY


# Landing -----------------------------------------------------------------


def land_orders(spark: SparkSession, src: Sources, landing_root: str, first, last=None) -> str:
    """Extract order lines of local days first..last and land them as one batch."""
    batch = landing.batch_id(first, last)
    days = landing.batch_days(batch)
    landing.land(spark, order_lines_extract(src, *days), landing_root, landing.ORDERS, batch)
    return batch


def land_users(spark: SparkSession, src: Sources, landing_root: str, first, last=None) -> str:
    """Extract registrations of local days first..last and land them as one batch."""
    batch = landing.batch_id(first, last)
    days = landing.batch_days(batch)
    landing.land(spark, users_extract(src, *days), landing_root, landing.USERS, batch)
    return batch


def land_yesterdays_orders(spark: SparkSession, src: Sources, landing_root: str, run_date) -> DataFrame:
    """Daily job: land yesterday's order lines; returns the batch read back."""
    batch = land_orders(spark, src, landing_root, yesterday(run_date))
    return landing.read_landed(spark, landing_root, landing.ORDERS, batch, ORDER_STAGING)


def land_yesterdays_users(spark: SparkSession, src: Sources, landing_root: str, run_date) -> DataFrame:
    """Daily job: land yesterday's registrations; returns the batch read back."""
    batch = land_users(spark, src, landing_root, yesterday(run_date))
    return landing.read_landed(spark, landing_root, landing.USERS, batch, USER_STAGING)


# Staging -----------------------------------------------------------------
#
# Every staging commit records the local days that staging holds in full, as
# sorted day ranges under "covered". Catching up stages exactly the other days.

FIRST_DAY = dt.date(1, 1, 1)


def covered_until(day) -> dict:
    """Commit info for a staging table that holds every local day up to ``day``."""
    return {"covered": [[FIRST_DAY.isoformat(), as_date(day).isoformat()]]}


def _day_column(schema) -> str:
    """The local day of a staged row: its order's, or its customer's registration."""
    return "tanggal" if "tanggal" in schema.names else "tanggal_regist"


def covered_days(store: VersionedStore, schema, snapshot: dict | None = None) -> list[tuple[dt.date, dt.date]]:
    """The ranges of local days that a staging table holds in full, in order.

    A table whose commits record none was loaded from all history: its last
    staged day may have been unfinished then, so only the days before it count.
    """
    snapshot = store.snapshot() if snapshot is None else snapshot
    info = store.latest_info(snapshot)
    if info is None:
        return []
    if "covered" in info:
        return [(as_date(first), as_date(last)) for first, last in info["covered"]]
    latest = store.read_parts(None, schema, snapshot).agg(F.max(_day_column(schema))).first()[0]
    return [] if latest is None else [(FIRST_DAY, latest - ONE_DAY)]


def _covered_with(ranges, batch: str) -> dict:
    """Commit info for the covered ranges and the days of a batch: neighbouring ranges become one."""
    joined: list[tuple[dt.date, dt.date]] = []
    for first, last in sorted([*ranges, landing.batch_days(batch)]):
        if joined and first <= joined[-1][1] + ONE_DAY:
            joined[-1] = (joined[-1][0], max(joined[-1][1], last))
        else:
            joined.append((first, last))
    return _ranges_info(joined)


def _ranges_info(ranges) -> dict:
    return {"covered": [[first.isoformat(), last.isoformat()] for first, last in ranges]}


def _merged_changes(store: VersionedStore, snapshot: dict | None = None) -> dict:
    """The commit info that says up to which revision changed orders were merged, to be kept by later commits."""
    info = store.latest_info(snapshot) or {}
    return {"changes_until": info["changes_until"]} if "changes_until" in info else {}


def _is_keyed(store: VersionedStore, snapshot: dict | None = None) -> bool:
    """Whether the newest staging commit records one row per key."""
    info = store.latest_info(snapshot)
    return bool(info and info.get("keyed") is True)


def _counts_after(scope: MergeScope, history: DataFrame, snapshot: dict) -> dict:
    """What a merge into keyed staging records: its rows before, as their own commit recorded or else counted, and the keys added."""
    _commit, _path, info = snapshot[STAGING_PART]
    before = json.loads(info or "{}").get("rows_staged")
    before = history.count() if before is None else before
    return {"rows_added": scope.added, "rows_replaced": scope.replaced, "rows_staged": before + scope.added}


def _stage(spark, landing_root, dataset, batch, staging_root, schema, keys, appending=False) -> DataFrame:
    incoming = landing.read_landed(spark, landing_root, dataset, batch, schema)
    store = VersionedStore(spark, staging_root)
    snapshot = store.snapshot()
    history = store.read_parts([STAGING_PART], schema, snapshot)
    keyed = history is not None and _is_keyed(store, snapshot)
    if history is None:  # no staging yet: the batch alone, reduced the same way
        history = incoming.limit(0)
    day = _day_column(schema)
    scope = merge_scope(history, incoming, keys, day) if keyed and not appending else None
    days = scope.days if scope else None
    info = {"batch": batch, "keyed": not appending} | _covered_with(covered_days(store, schema, snapshot), batch)
    info |= _merged_changes(store, snapshot)

    def with_counts(written: dict[str, DataFrame]) -> dict:
        staged, rows = written[STAGING_PART].count(), incoming.count() if appending else incoming.select(*keys).distinct().count()
        before = history.count() if appending else history.select(*keys).distinct().count()
        added = staged - before
        return info | {"rows_added": added, "rows_replaced": rows - added, "rows_staged": staged}

    record = info | _counts_after(scope, history, snapshot) if scope else with_counts
    if days is not None and not store.is_scattered(STAGING_PART, snapshot):
        # Only the days of the batch are merged and written; the others stay in their files.
        merged = upsert_days(history, incoming, keys, day, days)
        commit = store.publish_range(STAGING_PART, merged, day, *days, info=record, snapshot=snapshot)
    else:
        merged = append(history, incoming) if appending else upsert(history, incoming, keys, history_keyed=keyed, day=day if days else None)
        commit = store.publish({STAGING_PART: merged}, info=record)
    return store.read_version(STAGING_PART, commit, schema)


def stage_orders(spark: SparkSession, landing_root: str, batch: str, staging_root: str) -> DataFrame:
    """Merge one landed order batch into order staging and publish the result.

    The merge is written as a new staging version before it is published, so
    the old staging stays readable until the new one is complete. Rerunning
    the same batch gives the same staging.
    """
    return _stage(spark, landing_root, landing.ORDERS, batch, staging_root, ORDER_STAGING, ORDER_KEY)


def changes_position(info: dict) -> Position | None:
    """The last merged revision that a commit's info records."""
    if "changes_until" not in info:
        return None
    updated_at, number = info["changes_until"]
    return dt.datetime.fromisoformat(updated_at), number


def merge_changes(
    spark: SparkSession, src: Sources, revisions: Revisions, staging_root: str, until: Position | None = None
) -> DataFrame:
    """Bring order staging up to date with orders that were edited or arrived late; returns staging.

    Takes the revisions after those already merged (and up to ``until``), and
    replaces each of their orders whole: lines that an order no longer has leave
    staging, and so does an order that lost its creation time. The last merged
    revision is recorded in the commit. Without newer revisions nothing is written.
    A landed day holds its orders as they were then, so merge a day's batch before
    its changes.
    """
    store = VersionedStore(spark, staging_root)
    snapshot = store.snapshot()
    history = store.read_parts([STAGING_PART], ORDER_STAGING, snapshot)
    info = store.latest_info(snapshot) or {}
    headers = newer(revisions.headers, changes_position(info), until)
    position = last_position(headers)
    if position is None:
        return spark.createDataFrame([], ORDER_STAGING) if history is None else history
    states = latest_states(newer(headers, None, position))  # revisions that arrive from now on wait for the next run
    rows = staged_states(src, revisions, states)
    merged = rows if history is None else replace_groups(history, rows, states, "order_id")
    record = {"keyed": history is None or _is_keyed(store, snapshot), "changes_until": [position[0].isoformat(" "), position[1]]}
    covered = _ranges_info(covered_days(store, ORDER_STAGING, snapshot))
    commit = store.publish({STAGING_PART: merged}, info=record | covered)
    return store.read_version(STAGING_PART, commit, ORDER_STAGING)


def staging_history(spark: SparkSession, staging_root: str) -> DataFrame:
    """A row per merge into staging, oldest first by ``commit_no``: the batch's days and what it did to the rows.

    ``rows_added`` are the batch's keys that weren't staged before, ``rows_replaced``
    those that were. The counts were recorded with the staging they describe. The
    log has one row per commit, so numbering it in one task is no burden.
    """
    log = VersionedStore(spark, staging_root).commits()
    info = F.from_json("info", "first_day date, last_day date, batch string, rows_added long, rows_replaced long, rows_staged long")
    log = log.where(F.col("part") == STAGING_PART).select("commit", info.alias("info")).select("commit", "info.*")
    days = F.split("batch", r"\.\.")
    return log.select(
        F.row_number().over(Window.orderBy("commit")).alias("commit_no"),
        F.coalesce("first_day", days[0].cast("date")).alias("first_day"),
        F.coalesce("last_day", F.element_at(days, -1).cast("date")).alias("last_day"),
        "rows_added", "rows_replaced", "rows_staged",
    )


def staging_version_totals(spark: SparkSession, staging_root: str) -> DataFrame:
    """(commit_no, rows_staged, line_subtotal) of each version of order staging that can still be read, from its own rows."""
    store = VersionedStore(spark, staging_root)
    numbers = {commit: number for number, commit in enumerate(sorted(r["commit"] for r in store.commits().select("commit").distinct().collect()), 1)}
    kept = [commit for commit, _ in store.versions()]
    rows = store.read_versions(STAGING_PART, kept, ORDER_STAGING)
    totals = rows.groupBy("commit").agg(F.count("*").alias("rows_staged"), F.sum("subtotal").alias("line_subtotal"))
    versions = spark.createDataFrame([(commit, numbers[commit]) for commit in kept], "commit string, commit_no int")
    # A version without rows has a total, too.
    return versions.join(totals, "commit", "left").select("commit_no", F.coalesce("rows_staged", F.lit(0)).alias("rows_staged"), "line_subtotal")


def stage_users(spark: SparkSession, landing_root: str, batch: str, staging_root: str) -> DataFrame:
    """Merge one landed user batch into user staging and publish the result."""
    return _stage(spark, landing_root, landing.USERS, batch, staging_root, USER_STAGING, USER_KEY)


def append_user_batch_to_staging(spark: SparkSession, landing_root: str, batch: str, staging_root: str) -> DataFrame:
    """Append one chosen landed user batch to user staging, keeping every row.

    Not idempotent by design: running it twice appends the batch twice.
    """
    return _stage(spark, landing_root, landing.USERS, batch, staging_root, USER_STAGING, USER_KEY, appending=True)


def stage_orders_by_month(spark: SparkSession, landing_root: str, batch: str, staging_root: str) -> DataFrame:
    """Merge a landed batch into order staging held as one part per month of tanggal.

    Only the months the batch touches are read, merged and rewritten; every
    other month keeps its files. This equals the full merge because an order's
    creation time, and so its month, never changes between extracts.
    """
    incoming = landing.read_landed(spark, landing_root, landing.ORDERS, batch, ORDER_STAGING)
    month = F.date_format(F.col("tanggal"), "yyyy-MM")
    touched = sorted(r[0] for r in incoming.select(month.alias("m")).distinct().collect())
    store = VersionedStore(spark, staging_root)
    snapshot = store.snapshot()
    keyed = not snapshot or _is_keyed(store, snapshot)  # a merge into nothing leaves unique keys
    history = store.read_parts(touched, ORDER_STAGING, snapshot)
    if history is None:
        history = incoming.limit(0)
    merged = upsert(history, incoming, ORDER_KEY, history_keyed=keyed, day="tanggal").withColumn("month", month)
    if touched:
        info = {"batch": batch, "keyed": keyed} | _covered_with(covered_days(store, ORDER_STAGING, snapshot), batch)
        store.publish_split(merged, "month", touched, info=info)
    return store.read_parts(None, ORDER_STAGING)


def split_staging_by_month(spark: SparkSession, staging: DataFrame, staging_root: str, keyed: bool = False) -> None:
    """Store an existing order staging table as one part per month of tanggal.

    ``keyed`` records that the table holds one row per key, which lets later
    merges leave untouched keys in place.
    """
    month = F.date_format(F.col("tanggal"), "yyyy-MM")
    store = VersionedStore(spark, staging_root)
    # The months are found in what was written, so that staging is computed once.
    store.publish_split(staging.where("tanggal is not null").withColumn("month", month), "month", None, info={"keyed": keyed})


def initial_load_orders(spark: SparkSession, src: Sources, staging_root: str, last_day=None) -> DataFrame:
    """Build order staging from every order, or those up to a local day, and publish it as a keyed staging table.

    A load of every order may run during a day: catching up later stages its last day again.
    """
    info: dict = {"keyed": True}
    if last_day is not None:
        info |= covered_until(last_day) | {"last_day": as_date(last_day).isoformat()}
        _, end = JAKARTA.utc_bounds(last_day, last_day)
        src = src.replace(shop_orders=src.shop_orders.where(F.col("created_at") < ntz_literal(end)))

    def with_counts(written: dict[str, DataFrame]) -> dict:
        rows = written[STAGING_PART].count()
        return info | {"rows_added": rows, "rows_replaced": 0, "rows_staged": rows}

    store = VersionedStore(spark, staging_root)
    commit = store.publish({STAGING_PART: order_staging(src)}, info=with_counts)
    return store.read_version(STAGING_PART, commit, ORDER_STAGING)


def initial_load_users(spark: SparkSession, src: Sources, staging_root: str) -> DataFrame:
    """Build user staging from every registered user and publish it as a keyed staging table."""
    store = VersionedStore(spark, staging_root)
    commit = store.publish({STAGING_PART: user_staging(src)}, info={"keyed": True})
    return store.read_version(STAGING_PART, commit, USER_STAGING)


# Entry points for one day and for catching up -------------------------------


def run_order_day(spark: SparkSession, src: Sources, landing_root: str, staging_root: str, run_date) -> DataFrame:
    """Land yesterday's order lines, then merge that batch into order staging.

    A restart after landing reuses the landed batch of the same date.
    """
    day = yesterday(run_date)
    batch = landing.batch_id(day)
    if not landing.is_landed(spark, landing_root, landing.ORDERS, batch):
        land_orders(spark, src, landing_root, day)
    return stage_orders(spark, landing_root, batch, staging_root)


def run_user_day(spark: SparkSession, src: Sources, landing_root: str, staging_root: str, run_date) -> DataFrame:
    """Land yesterday's registrations, then merge that batch into user staging."""
    day = yesterday(run_date)
    batch = landing.batch_id(day)
    if not landing.is_landed(spark, landing_root, landing.USERS, batch):
        land_users(spark, src, landing_root, day)
    return stage_users(spark, landing_root, batch, staging_root)


def last_staged_day(spark: SparkSession, staging_root: str) -> dt.date | None:
    """The last local day that order staging holds in full; None when it holds none."""
    covered = covered_days(VersionedStore(spark, staging_root), ORDER_STAGING)
    return covered[-1][1] if covered else None


def missing_days(covered: list[tuple[dt.date, dt.date]], end: dt.date) -> list[dt.date]:
    """The days up to ``end`` that lie between or after the covered ranges; ``end`` alone if there are none."""
    if not covered:
        return [end]
    starts = [first for first, _ in covered[1:]] + [end + ONE_DAY]
    missing = []
    for (_, last), following in zip(covered, starts, strict=True):
        gap = (min(following, end + ONE_DAY) - last).days
        missing += [last + n * ONE_DAY for n in range(1, gap)]
    return missing


def catch_up_orders(spark: SparkSession, src: Sources, landing_root: str, staging_root: str, run_date) -> DataFrame:
    """Land and stage every missing local day up to yesterday, one day at a time, in order.

    Missing are the days that no staging commit covers in full, gaps before
    later runs included. Each completed day is recorded in its staging commit,
    so stopping after any day and running again goes on with the days still
    missing; a covered day is never merged again. Batches already landed are
    reused rather than extracted again.
    """
    store = VersionedStore(spark, staging_root)
    for day in missing_days(covered_days(store, ORDER_STAGING), yesterday(run_date)):
        run_order_day(spark, src, landing_root, staging_root, day + ONE_DAY)
    return store.read_parts([STAGING_PART], ORDER_STAGING)


# Side tables ---------------------------------------------------------------


def refresh_from_csv(spark: SparkSession, csv_path: str, target_root: str, schema=None) -> DataFrame:
    """Replace a side table with the rows of a CSV file; a missing old table is fine."""
    store = VersionedStore(spark, target_root)
    commit = store.publish({STAGING_PART: read_csv_table(spark, csv_path, schema)}, info={"source": csv_path})
    return store.read_version(STAGING_PART, commit, schema)


# Relational database targets and sources ------------------------------------


def publish_to_database(
    spark: SparkSession,
    store_root: str,
    url: str,
    tables: dict[str, str] | None = None,
    options: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> list[str]:
    """Replace database tables with the latest versions of a store's parts.

    ``tables`` maps part names (``all`` for a staging table, table names for a
    mart) to database table names; by default every part keeps its name. The
    rows come from the committed Parquet versions, so a failure on the database
    side never loses them and the publish can simply be run again.
    """
    store = VersionedStore(spark, store_root)
    snapshot = store.snapshot()  # one for all tables, so that a rebuild meanwhile never mixes two marts
    names = tables or {part: part for part in snapshot}
    for part, target in names.items():
        replace_table(store.read(part, snapshot=snapshot), url, target, batch_size=batch_size, options=options)
    return list(names.values())


def read_sources_from_database(
    spark: SparkSession,
    url: str,
    num_partitions: int = 8,
    options: dict[str, str] | None = None,
    tables=None,
) -> Sources:
    """Source tables read from the operational database, each split into id ranges.

    The id bounds of each table are read first (one small query), then the
    table is read by ``num_partitions`` parallel range queries on ``id`` (or
    ``order_id`` for lines), and cast to the declared schema.
    """
    frames = {}
    for name in tables or SOURCE_SCHEMAS:
        schema = SOURCE_SCHEMAS[name]
        column = "order_id" if name == "order_lines" else "id"
        cols = ", ".join(f.name for f in schema.fields if f.name != "location")
        if name == "user_profiles":
            cols += ", location_x, location_y"
        bounds = read_by_query(spark, url, f"SELECT min({column}) AS lo, max({column}) AS hi FROM {name}", options=options).first()
        query = f"SELECT {cols} FROM {name}"
        if bounds is None or bounds["lo"] is None:
            df = read_by_query(spark, url, query, options=options)
        else:
            df = read_by_query(
                spark, url, query, column, int(bounds["lo"]), int(bounds["hi"]), num_partitions, options=options
            )
        if name == "user_profiles":
            point = F.when(F.col("location_x").isNotNull() | F.col("location_y").isNotNull(),
                           F.struct(F.col("location_x").cast("double").alias("x"),
                                    F.col("location_y").cast("double").alias("y")))
            df = df.withColumn("location", point)
        frames[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return Sources(**frames)


# Registered runs over a source folder, each in a fresh job folder ----------

DAILY_RUN_DATE = "2024-03-11"
BACKFILL_ORDERS = ("2024-01-01", "2024-04-03", "2024-04-04")
BACKFILL_USERS = ("2024-01-01", "2024-04-02", "2024-04-03")


def initial_load_order_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build order staging from all orders in a source folder, write it, and return it."""
    run = new_run_dir(spark, "order-staging")
    return initial_load_orders(spark, load_sources(spark, source_dir), f"{run}/staging")


def initial_load_user_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build user staging from all registered users in a source folder, write it, and return it."""
    run = new_run_dir(spark, "user-staging")
    return initial_load_users(spark, load_sources(spark, source_dir), f"{run}/staging")


def land_daily_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the order lines of the day before 2024-03-11 and read the batch back."""
    run = new_run_dir(spark, "land-orders")
    return land_yesterdays_orders(spark, load_sources(spark, source_dir), f"{run}/landing", DAILY_RUN_DATE)


def land_daily_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the registrations of the day before 2024-03-11 and read the batch back."""
    run = new_run_dir(spark, "land-users")
    return land_yesterdays_users(spark, load_sources(spark, source_dir), f"{run}/landing", DAILY_RUN_DATE)


def backfill_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land order lines of 2024-01-01..2024-04-03 as one batch and read it back."""
    run = new_run_dir(spark, "backfill-orders")
    first, last, _run_date = BACKFILL_ORDERS
    batch = land_orders(spark, load_sources(spark, source_dir), f"{run}/landing", first, last)
    return landing.read_landed(spark, f"{run}/landing", landing.ORDERS, batch, ORDER_STAGING)


def backfill_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land registrations of 2024-01-01..2024-04-02 as one batch and read it back."""
    run = new_run_dir(spark, "backfill-users")
    first, last, _run_date = BACKFILL_USERS
    batch = land_users(spark, load_sources(spark, source_dir), f"{run}/landing", first, last)
    return landing.read_landed(spark, f"{run}/landing", landing.USERS, batch, USER_STAGING)


def merge_changed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order staging of a source folder after all orders that changed since were merged."""
    src, staging = load_sources(spark, source_dir), f"{new_run_dir(spark, 'changed-orders')}/staging"
    initial_load_orders(spark, src, staging)
    return merge_changes(spark, src, load_revisions(spark, source_dir), staging)


def orders_changed_after_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged lines that differ from what was landed, to size what the daily creation-time filter misses."""
    src, staging = load_sources(spark, source_dir), f"{new_run_dir(spark, 'landed-changes')}/staging"
    revisions = load_revisions(spark, source_dir)
    landed = initial_load_orders(spark, src, staging)
    return changed_order_lines(landed, merge_changes(spark, src, revisions, staging), latest_states(revisions.headers))


MERGED_RANGES = (("2024-03-25", "2024-04-30"), ("2024-04-24", "2024-05-31"), ("2024-05-25", "2024-06-30"))


def _staging_in_four_commits(spark: SparkSession, source_dir: str) -> str:
    """Order staging loaded up to March 2024, with three overlapping batches merged into it; returns its folder."""
    src, run = load_sources(spark, source_dir), new_run_dir(spark, "staging-versions")
    initial_load_orders(spark, src, f"{run}/staging", last_day="2024-03-31")
    for days in MERGED_RANGES:
        stage_orders(spark, f"{run}/landing", land_orders(spark, src, f"{run}/landing", *days), f"{run}/staging")
    return f"{run}/staging"


def staging_versions_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a first load and three overlapping batches did to order staging, for auditing the upsert."""
    return staging_history(spark, _staging_in_four_commits(spark, source_dir))


def prune_staging_versions(spark: SparkSession, source_dir: str, keep: int = 2) -> DataFrame:
    """The versions of order staging that are left after four commits and a prune."""
    staging = _staging_in_four_commits(spark, source_dir)
    VersionedStore(spark, staging).prune(keep)
    return staging_version_totals(spark, staging)


# What each registered run returns, in DuckDB SQL over the source tables.
LAND_DAILY_ORDER_LINES_SQL = order_extract_sql("2024-03-10", "2024-03-10")
LAND_DAILY_REGISTRATIONS_SQL = user_extract_sql("2024-03-10", "2024-03-10")
BACKFILL_ORDER_LINES_SQL = order_extract_sql(*BACKFILL_ORDERS[:2])
BACKFILL_REGISTRATIONS_SQL = user_extract_sql(*BACKFILL_USERS[:2])


def _staging_versions_sql() -> str:
    """The keys and rows of each of the four versions, and what each batch added."""
    through = ["2024-03-31", *(last for _, last in MERGED_RANGES)]
    versions = " UNION ALL ".join(
        f"SELECT {number} AS commit_no, {first} AS first_day, DATE '{last}' AS last_day" for number, first, last in
        zip(range(1, 5), ["NULL", *(f"DATE '{first}'" for first, _ in MERGED_RANGES)], through, strict=True)
    )
    return f"WITH staging AS ({ORDER_STAGING_SQL}), versions AS ({versions})"


STAGING_VERSIONS_HISTORY_SQL = f"""{_staging_versions_sql()}
SELECT v.commit_no, v.first_day, v.last_day,
       count(*) FILTER (WHERE s.tanggal > coalesce(p.last_day, DATE '0001-01-01')),
       count(*) FILTER (WHERE s.tanggal BETWEEN v.first_day AND p.last_day), count(*)
FROM versions v LEFT JOIN versions p ON p.commit_no = v.commit_no - 1 JOIN staging s ON s.tanggal <= v.last_day
GROUP BY ALL
"""
PRUNE_STAGING_VERSIONS_SQL = f"""{_staging_versions_sql()}
SELECT v.commit_no, count(*), sum(s.subtotal) FROM versions v JOIN staging s ON s.tanggal <= v.last_day
WHERE v.commit_no > 2 GROUP BY v.commit_no
"""
