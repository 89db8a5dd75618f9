"""Jobs that load, merge, compare and publish employee data from several sources.

What a job stores is published as a release (:mod:`staffwise.sources.releases`), so a run that
fails or stops leaves readers on what they had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffwise.operators.anonymity import anonymous_extract
from staffwise.operators.cleaning import clean_columns
from staffwise.operators.comparison import changed_values
from staffwise.operators.extract import good_lines, parse_extract_lines, rejected_lines
from staffwise.operators.feed import conflicting_base_rows, current_employees
from staffwise.operators.identity import people_with_several_ids as several_ids
from staffwise.operators.keys import review_keys
from staffwise.operators.register import REGISTER_SCHEMA, batch_members, extended_register
from staffwise.operators.states import attrition_revisions as revisions
from staffwise.operators.states import snapshot_history
from staffwise.operators.states import workforce_movements as movements
from staffwise.plans.extract_jobs import read_extract_lines
from staffwise.plans.feed_jobs import read_feed
from staffwise.plans.model import DEFAULT_AS_OF, WorkforceModel, read_raw_employees
from staffwise.plans.pipeline import build_workforce_model, read_exports
from staffwise.schemas import FACT_COLUMNS, RAW_NAMES
from staffwise.session import scratch_path, stored, work_path
from staffwise.sources import Releases, publish_tables, read_raw_csv

# Fact columns that only depend on an employee's record, not on the run.
COMPARED_COLUMNS = [c for c in FACT_COLUMNS if c not in (
    "surrogate_id", "id", "employee_id", "tenure_days", "tenure_years", "age_at_hire",
    "performancescore_raw", "dateofhire_raw", "dateoftermination_raw")]


def load_employee_csv(spark: SparkSession, csv_path: str, root: str, strict: bool = False) -> DataFrame:
    """Load the employee CSV extract at ``csv_path`` as the raw table under ``root``, and return it.

    Rows that are equal in all columns load once.  Rows without empid, and all rows of an
    empid that has different ones, go to the table ``set_aside`` with the reason and their number
    of copies.  ``strict`` refuses the load if any empid is null or occurs twice.  Malformed
    records always refuse it.  A refused load leaves the former table as it was.
    """
    releases = Releases(spark, root)
    with releases.new() as folder:
        reviewed = stored(review_keys(stored(read_raw_csv(spark, csv_path), "employee-csv"), "empid"), "reviewed-rows")
        refused = reviewed.where("reason IS NOT NULL OR copies > 1")
        if strict and not refused.isEmpty():
            raise ValueError(f"empid is null or repeated in {csv_path}; nothing was loaded")
        reviewed.where("reason IS NULL").select(*RAW_NAMES).write.parquet(f"{folder}/employees")
        reviewed.where("reason IS NOT NULL").write.parquet(f"{folder}/set_aside")
    return releases.table("employees")


def refresh_workforce(base: DataFrame, lines: DataFrame, feed: DataFrame, root: str, as_of=DEFAULT_AS_OF) -> Releases:
    """Merge base extract, CSV drops and record feed, and publish the whole model built from the result.

    Good drop lines count as base rows.  The release also holds the tables
    ``current_employees``, ``rejected_lines`` with file, line number and reason, and
    ``conflicting_rows`` of employees whose base rows differ.  If no employee remains, nothing is
    published.
    """
    spark = base.sparkSession
    releases = Releases(spark, root)
    with releases.new() as folder:
        parsed = parse_extract_lines(lines)
        everything = stored(base.select(*RAW_NAMES).unionByName(good_lines(parsed).select(*RAW_NAMES)), "base-rows")
        rejected_lines(parsed).write.parquet(f"{folder}/rejected_lines")
        conflicting_base_rows(everything).write.parquet(f"{folder}/conflicting_rows")
        current_employees(everything, feed).write.parquet(f"{folder}/current_employees")
        current = spark.read.parquet(f"{folder}/current_employees").select(*RAW_NAMES)
        build_workforce_model(current, folder, as_of)
    return releases


def nightly_workforce_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The clean employee fact after a nightly run over all three sources."""
    return refresh_workforce(read_raw_employees(spark, data_dir), read_extract_lines(spark, data_dir), read_feed(spark, data_dir),
                             work_path(spark, "nightly"), as_of).table("tables/fact")


def feed_current_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the current employee table as of each delivery batch."""
    history = snapshot_history(read_raw_employees(spark, data_dir), read_feed(spark, data_dir))
    return publish_tables(spark, work_path(spark, "snapshot-history"), {"history": history}).table("history")


def workforce_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly staff movements per department."""
    return movements(read_raw_employees(spark, data_dir), read_feed(spark, data_dir))


def attrition_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How later deliveries revised the published monthly attrition."""
    return revisions(read_raw_employees(spark, data_dir), read_feed(spark, data_dir))


def people_with_several_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """People recorded under more than one employee id across base extract, CSV drops and record feed."""
    return several_ids({"in_base": read_raw_employees(spark, data_dir), "in_drops": good_lines(parse_extract_lines(read_extract_lines(spark, data_dir))),
                        "in_feed": read_feed(spark, data_dir)})


def anonymous_workforce_extract(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Employee rows in which nobody can be told from fewer than ``k`` people."""
    return anonymous_extract(WorkforceModel.from_dir(spark, data_dir).events, k)


def refresh_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned value in which the current employees differ from the base extract."""
    base, feed = read_raw_employees(spark, data_dir), read_feed(spark, data_dir)
    before, after = (clean_columns(current_employees(base, x).select(*RAW_NAMES), DEFAULT_AS_OF) for x in (feed.where("false"), feed))
    return changed_values(before, after, "employee_id", COMPARED_COLUMNS)


def register_members(spark: SparkSession, root: str, base: DataFrame | None, feed: DataFrame | None) -> DataFrame:
    """Extend the register of dimension members under ``root`` by those of a base extract and a feed."""
    releases = Releases(spark, root)
    register = releases.table("register") if releases.current() else spark.createDataFrame([], REGISTER_SCHEMA)
    for rows, batch in ((base, None), (feed, "batch_id")):
        if rows is not None:
            members = stored(batch_members(clean_columns(rows, DEFAULT_AS_OF), batch), "members")
            register = publish_tables(spark, root, {"register": extended_register(register, members)}).table("register")
    return register


def lasting_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new register with the members of the base extract, extended by those of the feed."""
    return register_members(spark, scratch_path(spark, "register"), read_raw_employees(spark, data_dir), read_feed(spark, data_dir))


def publish_bi_releases(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the exports of the base extract, then those after the feed; one row per release and export.

    Both take dimension ids from one register, so a member keeps its id.
    """
    base, feed = read_raw_employees(spark, data_dir), read_feed(spark, data_dir)
    register = lasting_dimension_ids(spark, data_dir)
    releases = Releases(spark, scratch_path(spark, "bi-releases"))
    for delivered in (feed.where("false"), feed):
        employees = stored(current_employees(base, delivered).select(*RAW_NAMES), "employees")
        with releases.new() as folder:
            build_workforce_model(employees, folder, as_of, register=register)
    current, rows = releases.current(), []
    for number in releases.completed():
        rows += [(number, name, exported.count(), number == current) for name, exported in read_exports(releases, number).items()]
    return spark.createDataFrame(rows, "release int, export string, rows bigint, is_current boolean")
