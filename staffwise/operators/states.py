"""The employee table as it stood at earlier points of the record feed.

A state is what the merge of base extract and feed gives for the deliveries up to some
period: a delivery batch, or a month of changes.  An employee's state only changes in
periods with a version that beats all earlier ones.  Those versions are found first,
from one row per employee and period, so that no employee is repeated for periods without news
and even the busiest employee has no more rows than there are periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from staffwise.functions import attrition_flag, parse_mixed_date
from staffwise.operators.attrition import attrition_rates
from staffwise.operators.features import coerce_dates, event_features
from staffwise.operators.feed import (
    CONTENT_COLUMNS,
    KEY,
    base_versions,
    feed_versions,
    is_present,
    version_rank,
)
from staffwise.schemas import RAW_NAMES

PERIOD = "_period"


def _by_key() -> WindowSpec:
    return Window.partitionBy(KEY).orderBy(F.col(PERIOD).asc_nulls_first())


def winning_versions(base: DataFrame, feed: DataFrame, period: Column, columns: list[str] | None = None) -> DataFrame:
    """Each version that became an employee's current one, with the period in which it did.

    Base rows have a null period, before all others.  A late version that is older than the
    current one wins nothing.  ``columns`` names the record's columns to keep, by default all.
    """
    versions = base_versions(base).withColumn(PERIOD, F.lit(None).cast("long")).unionByName(
        feed_versions(feed, period.cast("long").alias(PERIOD)))
    payload = [c for c in versions.columns if c not in (KEY, PERIOD)] if columns is None else ["_src", "op", *columns]
    best = versions.groupBy(KEY, PERIOD).agg(
        F.max(version_rank()).alias("_rank"), F.max_by(F.struct(*payload), version_rank()).alias("_v"))
    before = F.max("_rank").over(_by_key().rowsBetween(Window.unboundedPreceding, -1))
    return best.withColumn("_before", before).where("_before IS NULL OR _rank > _before").select(
        KEY, PERIOD, *[F.col("_v")[c].alias(c) for c in payload])


def snapshot_history(base: DataFrame, feed: DataFrame) -> DataFrame:
    """The current employee table as of each delivery batch, as intervals of batches.

    One row per employee and longest run of batches after which the employee's current record
    was the same.  The record held from ``from_batch`` (null: before any delivery) until
    just before ``to_batch`` (null: to this day).  Employees have no row while deleted.
    """
    record = F.when(is_present(), F.struct(*CONTENT_COLUMNS, "changed_at", "received_at"))
    states = winning_versions(base, feed, F.col("batch_id")).select(KEY, PERIOD, record.alias("_record"))
    changes = states.withColumn("_former", F.lag("_record").over(_by_key())).where(~F.col("_record").eqNullSafe(F.col("_former")))
    runs = changes.withColumn("to_batch", F.lead(PERIOD).over(_by_key())).where("_record IS NOT NULL")
    columns = [F.col(KEY).alias(c) if c == "empid" else F.col("_record")[c].alias(c) for c in [*RAW_NAMES, "changed_at", "received_at"]]
    return runs.select(F.col(PERIOD).alias("from_batch"), "to_batch", *columns)


def workforce_movements(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Per month and department: opening staff, joiners, leavers, moves in and out, closing staff.

    A month's staff are the employees who have not left by the records changed in or before it.
    An employee without a department keeps the last known one, else counts under 'unknown'.
    Months run from the first to the last change in the feed, none skipped; departments
    without staff before and after a month have no row.
    """
    month = F.year("changed_at") * 12 + F.month("changed_at") - 1
    first, last = feed.agg(F.min(month), F.max(month)).first()
    if first is None:
        first, last = 0, -1
    department = F.when(is_present(), F.nullif(F.lower(F.trim("department")), F.lit("")))
    known = F.coalesce(F.last(department, ignorenulls=True).over(_by_key().rowsBetween(Window.unboundedPreceding, 0)), F.lit("unknown"))
    is_staff = is_present() & ~attrition_flag("termd", "dateoftermination", "employmentstatus")
    states = winning_versions(base, feed, month).select(KEY, F.coalesce(PERIOD, F.lit(first - 1)).alias(PERIOD), F.when(is_staff, known).alias("_now"))
    moves = states.withColumn("_then", F.lag("_now").over(_by_key())).where(~F.col("_now").eqNullSafe(F.col("_then")))

    def counted(side: str, alone: str, other: str, change: str) -> Column:
        only = F.col(other).isNull()
        return F.struct(F.col(side).alias("department"), F.when(only, alone).otherwise(change).alias("kind"))

    sides = F.array(counted("_then", "leavers", "_now", "moved_out"), counted("_now", "joiners", "_then", "moved_in"))
    kinds = ["joiners", "leavers", "moved_in", "moved_out"]
    sums = moves.select(PERIOD, F.inline(sides)).where("department IS NOT NULL").groupBy("department", PERIOD).agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in kinds])

    # one row for each month since a department's first; departments times months at most
    sums = sums.withColumn("_next", F.lead(PERIOD, 1, last + 1).over(Window.partitionBy("department").orderBy(PERIOD)))
    months = sums.select("*", F.explode(F.sequence(PERIOD, F.greatest(PERIOD, F.col("_next") - 1))).alias("_month"))
    months = months.withColumns({k: F.when(F.col("_month") == F.col(PERIOD), F.col(k)).otherwise(F.lit(0)) for k in kinds})
    net = F.col("joiners") + F.col("moved_in") - F.col("leavers") - F.col("moved_out")
    closing = F.sum(net).over(Window.partitionBy("department").orderBy("_month"))
    months = months.withColumn("closing", closing).withColumn("opening", F.col("closing") - net)
    return months.where((F.col("_month") >= first) & (F.col("_month") <= last) & (F.greatest("opening", "closing") > 0)).select(
        F.format_string("%04d-%02d", F.floor(F.col("_month") / 12), F.col("_month") % 12 + 1).alias("month"),
        "department", "opening", *kinds, "closing")


def attrition_revisions(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Every change of a month's attrition from one publication to the next.

    Monthly attrition is published for the base extract (``published`` is null), then for each
    month in which records arrived.  No publication is computed as a whole: an employee whose
    record changed leaves the event month of the former record and enters that of the new
    one, and running sums of these differences give the figures before and after.
    """
    arrived = F.year("received_at") * 12 + F.month("received_at") - 1
    versions = winning_versions(base, feed, arrived, ["termd", "dateofhire", "dateoftermination", "employmentstatus"])
    # the explode keeps the dates from being parsed again for each mention
    dated = versions.select("*", F.inline(F.array(F.struct(
        parse_mixed_date("dateofhire").alias("date_of_hire"), parse_mixed_date("dateoftermination").alias("date_of_termination"),
        attrition_flag("termd", "dateoftermination", "employmentstatus").alias("attrition_flag")))))
    events = event_features(coerce_dates(dated))
    event = F.when(is_present() & F.col("event_month").isNotNull(), F.struct("event_month", "is_terminated"))
    states = events.select(KEY, PERIOD, event.alias("_now")).withColumn("_then", F.lag("_now").over(_by_key()))

    def counted(side: str, sign: int) -> Column:
        return F.struct(F.col(side)["event_month"].alias("event_month"), F.lit(sign).alias("employees"),
                        (F.col(side)["is_terminated"] * sign).alias("leavers"))

    changes = states.where("NOT _now <=> _then").select(PERIOD, F.inline(F.array(counted("_now", 1), counted("_then", -1))))
    sums = changes.where("event_month IS NOT NULL").groupBy(PERIOD, "event_month").agg(
        F.sum("employees").alias("employees"), F.sum("leavers").alias("leavers")).where("employees != 0 OR leavers != 0")

    # one row for each revised month and publication from here on
    so_far = Window.partitionBy("event_month").orderBy(F.col(PERIOD).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    after = sums.select(PERIOD, "event_month", F.sum("employees").over(so_far).alias("employees_start"), F.sum("leavers").over(so_far).alias("employees_left"),
                        "employees", "leavers")
    after = attrition_rates(after).withColumnsRenamed({
        "employees_start": "new_employees", "employees_left": "new_leavers", "attrition_percent": "new_percent"}).drop("attrition_rate")
    both = attrition_rates(after.withColumns({
        "employees_start": F.col("new_employees") - F.col("employees"), "employees_left": F.col("new_leavers") - F.col("leavers")}))
    published = F.when(F.col(PERIOD).isNotNull(), F.format_string("%04d-%02d", F.floor(F.col(PERIOD) / 12), F.col(PERIOD) % 12 + 1))
    return both.select(published.alias("published"), "event_month", F.col("employees_start").alias("old_employees"), "new_employees",
                       F.col("employees_left").alias("old_leavers"), "new_leavers", F.col("attrition_percent").alias("old_percent"), "new_percent")
