"""The employee record feed: current state, history, changes and delivery checks.

Every delivered row is a whole version of one employee's raw record.  The key
is ``empid`` with spaces trimmed; versions of one employee are ordered by
``changed_at``, then ``received_at``, ``source_file`` and ``record_no``.

Latest-version selection is an aggregate (``max``), which combines on every
partition before the shuffle, so a key carrying a large share of the rows
costs no more than any other.  Sequences (history, transfers, pay changes,
late arrivals) use :mod:`staffwise.operators.sequences`, chunked by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staffwise.functions import parse_number
from staffwise.operators.sequences import (
    neighbour_values,
    ntz_micros,
    prior_maximum,
)
from staffwise.schemas import RAW_NAMES

VERSION_ORDER = ["changed_at", "received_at", "source_file", "record_no"]
KEY = "_key"
CONTENT_COLUMNS = [c for c in RAW_NAMES if c != "empid"]
# A day of the change time: the run of rows a sequence window sees at once.
_BASE_DAY = "0001-01-01"


def employee_key(col: str = "empid") -> Column:
    """Trimmed empid; null when missing or blank."""
    return F.nullif(F.trim(F.col(col)), F.lit(""))


def change_day(col: str = "changed_at") -> Column:
    """Chunk of a version sequence: the day of the change (base rows before any day)."""
    return F.coalesce(F.to_date(F.col(col)), F.lit(_BASE_DAY).cast("date"))


def fingerprint(columns: list[str]) -> Column:
    """128 bits that tell rows with different values in ``columns`` apart, nulls included."""
    values = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(*values[::-1]).alias("b"))


def _raw_with_key(df: DataFrame) -> list[Column]:
    return [F.col(KEY).alias("empid") if c == "empid" else F.col(c) for c in RAW_NAMES]


def _base_keys(base: DataFrame, *values: Column) -> DataFrame:
    """The keys of the base extract, whether rows of each differ, and other aggregates of them."""
    keyed = base.select(employee_key().alias(KEY), *RAW_NAMES, fingerprint(CONTENT_COLUMNS).alias("_print"))
    return keyed.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        (F.min("_print") != F.max("_print")).alias("_conflict"), *values)


def _no_delivery() -> list[Column]:
    """The version order of a base row, which no delivery brought."""
    return [F.lit(None).cast(t).alias(c) for c, t in zip(VERSION_ORDER, ["timestamp_ntz", "timestamp_ntz", "string", "bigint"])]


def base_versions(base: DataFrame) -> DataFrame:
    """One row per key of the base extract: its record, or a conflict marker.

    Exact repeats count once; a key with two different rows becomes a
    ``conflict`` row, which hides the key until a feed version arrives.
    """
    row = F.struct(*[F.col(c) for c in CONTENT_COLUMNS])
    per_key = _base_keys(base, F.min(row).alias("_lo"))
    single = ~F.col("_conflict")
    return per_key.select(
        KEY,
        F.when(single, F.lit("base")).otherwise(F.lit("conflict")).alias("_src"),
        *_no_delivery(),
        F.lit("U").alias("op"),
        F.col(KEY).alias("empid"),
        *[F.when(single, F.col("_lo")[c]).alias(c) for c in CONTENT_COLUMNS],
    )


def conflicting_base_rows(base: DataFrame) -> DataFrame:
    """The different rows of each key that has several in the base extract; such keys have no base version."""
    keyed = base.select(employee_key().alias(KEY), *RAW_NAMES)
    conflicts = _base_keys(base).where("_conflict").select(KEY)
    return keyed.join(conflicts, KEY, "left_semi").select(*RAW_NAMES).distinct()


def feed_versions(feed: DataFrame, *extra: Column) -> DataFrame:
    """Feed rows with a usable key, in the version-row layout of :func:`base_versions`."""
    return feed.select(
        employee_key().alias(KEY), F.lit("feed").alias("_src"),
        *VERSION_ORDER, "op", "empid", *CONTENT_COLUMNS, *extra,
    ).where(F.col(KEY).isNotNull()).withColumn("empid", F.col(KEY))


def version_rank() -> Column:
    """What orders the versions of one employee: any delivery after the base row, then the version order."""
    return F.struct((F.col("_src") == "feed").alias("_is_feed"), *[F.col(c) for c in VERSION_ORDER])


def is_present() -> Column:
    """Whether a version row stands for an employee: it is no deletion and no conflict."""
    return (F.col("_src") != "conflict") & (F.col("op") != "D")


def latest_versions(versions: DataFrame, *values: Column) -> DataFrame:
    """Reduce version rows to one per key: the last feed version, else the base row.

    Idempotent and order-free: reducing again with the same or older rows
    changes nothing, which makes it safe for replayed micro-batches.  ``values`` are further
    aggregates of all versions of a key.
    """
    rest = [c for c in versions.columns if c not in (KEY, "empid", *VERSION_ORDER)]
    version = F.struct(version_rank().alias("_rank"), *rest)  # the rank holds the version order once
    # Made before the aggregate, a version is compared and kept as one value, not column by column.
    latest = versions.withColumn("_v", version).groupBy(KEY).agg(F.max("_v").alias("_v"), *values)
    return latest.select(
        KEY, *[F.col(KEY if c == "empid" else f"_v._rank.{c}" if c in VERSION_ORDER else f"_v.{c}").alias(c)
               for c in versions.columns if c != KEY], *latest.columns[2:])


def current_rows(latest: DataFrame) -> DataFrame:
    """The current raw record of every present employee: deletions and conflicts removed."""
    return latest.where(is_present()).select(*RAW_NAMES, "changed_at", "received_at")


def current_employees(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed onto the base extract: the current raw record per employee.

    Base rows and deliveries are reduced together, so whole records are shuffled once.  A key
    without deliveries whose base rows differ is a conflict, as in :func:`base_versions`.
    """
    base_rows = base.select(
        employee_key().alias(KEY), F.lit("base").alias("_src"), *_no_delivery(), F.lit("U").alias("op"), "empid",
        *CONTENT_COLUMNS, fingerprint(CONTENT_COLUMNS).alias("_print")).where(F.col(KEY).isNotNull())
    versions = base_rows.unionByName(feed_versions(feed), allowMissingColumns=True)
    latest = latest_versions(versions, (F.min("_print") != F.max("_print")).alias("_conflict"))
    return current_rows(latest.where((F.col("_src") == "feed") | ~F.col("_conflict")))


def employee_version_history(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Every distinct version of each employee's record with its validity interval.

    Neighbouring rows with equal content merge into the first; a deletion ends
    the version before it and is not a version itself.  Whole records are shuffled
    once, by employee and day; what a day has to know of the others comes from
    :func:`_days_of_versions`.
    """
    base_rows = base_versions(base).where(F.col("_src") == "base")
    rows = base_rows.unionByName(feed_versions(feed)).withColumns({
        "_day": change_day(), "_print": fingerprint(CONTENT_COLUMNS), "_deleted": F.col("op") == "D"})
    in_day = Window.partitionBy(KEY, "_day").orderBy(*[F.col(c).asc_nulls_first() for c in _DAY_ORDER])
    events = rows.join(_days_of_versions(rows, in_day), [KEY, "_day"]).select(
        "*", F.lag(_state()).over(in_day).alias("_before"),
    ).withColumn("_start", _starts(F.coalesce("_before", "_day_before"))).where(F.col("_start") | F.col("_deleted"))
    numbered = events.select(
        "*", F.coalesce(F.lead("changed_at").over(in_day), F.col("_day_next")).alias("valid_to"),
        (F.col("_versions_before") + F.count_if("_start").over(in_day)).cast("int").alias("version"))
    return numbered.where("_start").select(
        F.col(KEY).alias("empid"), "version", F.col("changed_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"), *CONTENT_COLUMNS)


_DAY_ORDER = [*VERSION_ORDER, "_deleted", "_print"]


def _state() -> Column:
    return F.struct("_deleted", "_print")


def _starts(before: Column) -> Column:
    """Whether a row begins a version, given the state before it (null if there is none)."""
    return ~F.col("_deleted") & (before.isNull() | before["_deleted"] | (before["_print"] != F.col("_print")))


def _days_of_versions(rows: DataFrame, in_day: WindowSpec) -> DataFrame:
    """For each employee and day of changes: the state before it, the number of versions that
    began before it, and the time of the first version or deletion after it.

    Reads no content but its fingerprints.
    """
    lean = rows.select(KEY, "_day", *_DAY_ORDER).select(
        "*", F.lag(_state()).over(in_day).alias("_before"), F.lead("_deleted").over(in_day).isNull().alias("_last"))
    first, start = F.col("_before").isNull(), _starts(F.col("_before"))
    days = lean.groupBy(KEY, "_day").agg(
        F.max(F.when(first, _state())).alias("_first"), F.max(F.when(F.col("_last"), _state())).alias("_end"),
        F.min("changed_at").alias("_first_at"), F.count_if(~first & start).alias("_more"),
        F.min(F.when(~first & (start | F.col("_deleted")), F.col("changed_at"))).alias("_more_at"))
    forward = Window.partitionBy(KEY).orderBy("_day")
    days = days.select("*", F.lag("_end").over(forward).alias("_day_before")).select(
        KEY, "_day", "_day_before", "_more", "_first_at", "_more_at", F.col("_first._deleted").alias("_deleted"), F.col("_first._print").alias("_print"))
    start = _starts(F.col("_day_before"))
    days = days.select(KEY, "_day", "_day_before", (F.col("_more") + start.cast("int")).alias("_begun"),
                       F.when(start | F.col("_deleted"), F.col("_first_at")).otherwise(F.col("_more_at")).alias("_event_at"))
    earlier = forward.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(KEY).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    return days.select(KEY, "_day", "_day_before", F.coalesce(F.sum("_begun").over(earlier), F.lit(0)).alias("_versions_before"),
                       F.min("_event_at").over(later).alias("_day_next"))


def department_transfers(feed: DataFrame) -> DataFrame:
    """Each change of an employee's department (trimmed, case-insensitive) across versions."""
    rows = feed_versions(feed).withColumn("_dept", F.trim("department")).where(
        (F.col("op") != "D") & F.col("_dept").isNotNull() & (F.col("_dept") != ""))
    with_prev = neighbour_values(rows, KEY, VERSION_ORDER, change_day(), ["_dept"], "_prev")
    moved = F.col("_prev_dept").isNotNull() & (F.lower("_prev_dept") != F.lower("_dept"))
    return with_prev.where(moved).select(
        F.col(KEY).alias("empid"), "changed_at",
        F.col("_prev_dept").alias("from_department"), F.col("_dept").alias("to_department"))


def salary_change_events(feed: DataFrame) -> DataFrame:
    """Each change of an employee's parsed salary across versions, with the change in percent."""
    rows = feed_versions(feed).withColumn("_salary", parse_number("salary")).where(
        (F.col("op") != "D") & F.col("_salary").isNotNull())
    with_prev = neighbour_values(rows, KEY, VERSION_ORDER, change_day(), ["_salary"], "_prev")
    old, new = F.col("_prev_salary"), F.col("_salary")
    pct = F.when(old != 0, F.lit(100.0) * (new - old).cast("double") / old.cast("double"))
    return with_prev.where(old.isNotNull() & (old != new)).select(
        F.col(KEY).alias("empid"), "changed_at", old.alias("old_salary"),
        new.alias("new_salary"), pct.alias("change_pct"))


def late_feed_records(feed: DataFrame) -> DataFrame:
    """Records that arrived after a newer version of the same employee had arrived.

    The greatest change time among earlier arrivals is a running maximum in
    arrival order, chunked by arrival day.
    """
    rows = feed.select(employee_key().alias(KEY), "source_file", "record_no", "changed_at",
                       "received_at").where(F.col(KEY).isNotNull())
    with_max = prior_maximum(rows, KEY, ntz_micros("received_at"),
                             F.to_date("received_at"), "changed_at", "newer_changed_at")
    late = with_max.where(F.col("newer_changed_at") > F.col("changed_at"))
    return late.dropDuplicates(["source_file", "record_no"]).select(
        "source_file", "record_no", F.col(KEY).alias("empid"), "changed_at", "received_at",
        "newer_changed_at")


def feed_duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Records delivered more than once with identical content (op, change time, 36 columns)."""
    content = ["op", "changed_at", *RAW_NAMES]
    grouped = feed.groupBy(*content).agg(
        F.count(F.lit(1)).cast("long").alias("copies"),
        F.count_distinct("source_file", "record_no").cast("long").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "empid", "changed_at", "op", "copies", "deliveries", "first_received_at",
        "last_received_at")


def feed_batch_audit(feed: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per delivery batch: rows, employees, deletions, late rows, repeats and arrival span.

    Rows are first reduced to distinct rows with their counts (a partial
    aggregate), then summed per batch.
    """
    distinct_rows = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    late = F.col("received_at") > F.col("changed_at") + F.expr(
        f"INTERVAL {int(late_after_days)} DAYS")
    return distinct_rows.groupBy("batch_id").agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count_distinct(employee_key()).cast("long").alias("employees"),
        F.coalesce(F.sum(F.when(F.col("op") == "D", F.col("_n"))), F.lit(0)).cast("long")
        .alias("deletes"),
        F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).cast("long").alias("late_rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeats"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
