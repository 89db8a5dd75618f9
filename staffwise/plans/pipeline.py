"""The end-to-end rebuild: raw employees to stored tables and BI exports.

``rebuild_workforce_model`` reads the raw extract once, writes the clean fact
and every later table as Parquet, reads each stored table back for the next
stage - which cuts lineage and gives the planner real sizes - and finally writes
the eight CSV exports.  All of it is one release, which readers see when it is
complete.  Row counts come from the written files (Parquet footers), so no stage
is recomputed to count it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.operators import attrition, features, marts, star
from staffwise.operators.cleaning import clean_employee_fact
from staffwise.operators.keys import key_violations, require_rows
from staffwise.operators.register import same_member
from staffwise.plans.model import DEFAULT_AS_OF, WorkforceModel, read_raw_employees
from staffwise.schemas import WIDE_COLUMNS
from staffwise.session import work_path
from staffwise.sources import Releases, export_csv, read_csv_export, write_table

log = logging.getLogger(__name__)

# Export name -> (source table, dimension filter for the BI dimension files).
EXPORTS: list[str] = [
    "showcase/wide", "showcase/monthly", "bi/departments", "bi/positions", "bi/managers",
    "bi/races", "bi/fact", "bi/monthly",
]
_DIMENSION_EXPORTS = {"bi/departments": "department", "bi/positions": "position",
                      "bi/managers": "manager", "bi/races": "race"}
_DIMENSION_NAMES = {"department": ("department_name", "department_id"),
                    "position": ("position_title", "position_id"),
                    "manager": ("manager_name", "manager_id"),
                    "race": ("race_name", "race_id")}


def dimension_export(clean_dims: DataFrame, dimension: str) -> DataFrame:
    """A clean BI dimension as exported: member name, then id."""
    name_col, id_col = _DIMENSION_NAMES[dimension]
    return clean_dims.where(F.col("dimension") == dimension).select(
        F.col("member").alias(name_col), F.col("member_id").alias(id_col))


def publish_bi_exports(wide: DataFrame, monthly: DataFrame, clean_dims: DataFrame,
                       bi: DataFrame, bi_monthly: DataFrame, out_dir: str) -> DataFrame:
    """Write the showcase and BI CSV exports under ``out_dir``; one row per export with its rows."""
    spark = wide.sparkSession
    sources = {
        "showcase/wide": (wide, False),
        "showcase/monthly": (monthly, True),
        "bi/fact": (bi, False),
        "bi/monthly": (bi_monthly, True),
    }
    for name, dim in _DIMENSION_EXPORTS.items():
        sources[name] = (dimension_export(clean_dims, dim), True)
    counts = []
    for name in EXPORTS:
        df, single = sources[name]
        counts.append((name, export_csv(df, f"{out_dir.rstrip('/')}/{name}", single_file=single)))
    return spark.createDataFrame(counts, "export string, rows bigint")


def rebuild_workforce_model(raw: DataFrame, out_dir: str, as_of=DEFAULT_AS_OF,
                            unique_employees: bool = False) -> DataFrame:
    """Rerun the whole chain and publish it as the next release of ``out_dir``; return row counts.

    An empty clean fact, a violated key or a run that stops midway publishes nothing;
    ``unique_employees`` also refuses null or repeated values of ``empid``.
    Read a table back with ``Releases(spark, out_dir).table("tables/fact")``.
    """
    with Releases(raw.sparkSession, out_dir).new() as folder:
        return build_workforce_model(raw, folder, as_of, unique_employees)


def build_workforce_model(raw: DataFrame, folder: str, as_of=DEFAULT_AS_OF,
                          unique_employees: bool = False, register: DataFrame | None = None) -> DataFrame:
    """Write every table and export of one run to a new ``folder``; one row per table with its rows.

    Dimension members are numbered afresh, or take their ids from a ``register`` that holds all of
    them.  Hash-key clashes of the dimensions go to ``tables/key_clashes``.
    """
    spark = raw.sparkSession
    tables = f"{folder}/tables"
    counts: dict[str, int] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        counts[name] = write_table(df, f"{tables}/{name}")
        return spark.read.schema(df.schema).parquet(f"{tables}/{name}")

    if unique_employees and not key_violations(raw, "empid").isEmpty():
        raise ValueError("empid is null or repeated in the raw extract; nothing was published")
    fact = store("fact", clean_employee_fact(raw, as_of))
    require_rows(fact, "the clean employee fact")
    bad_ids = key_violations(fact, "id")
    if not bad_ids.isEmpty():
        raise ValueError("the clean employee fact violates its id key")

    members = star.dimension_members(fact)
    hashed = store("hashed_dimensions", star.hashed_dimensions(members))
    counts.pop("hashed_dimensions")
    for dim in star.DIMENSIONS:
        store(f"dim_{dim}", hashed.where(F.col("dimension") == dim).select("member", "member_key"))
    store("key_clashes", star.dimension_key_clashes(hashed))
    if counts["key_clashes"]:
        log.warning("%d keys of hashed dimensions stand for several members; see %s/key_clashes",
                    counts["key_clashes"], tables)

    numbered = store("numbered_dimensions", star.numbered_dimensions(members) if register is None else
                     register.join(members, same_member(register, members), "left_semi").select("dimension", "member", "member_id"))
    counts.pop("numbered_dimensions")
    clean = star.clean_dimensions(numbered)
    wide = store("wide", features.tenure_buckets(features.event_features(features.coerce_dates(
        star.attach_dimension_ids(fact, numbered)))).select(*WIDE_COLUMNS))
    monthly = store("monthly", attrition.monthly_attrition(wide))
    bi = store("bi_fact", marts.bi_employee_fact(wide))
    bi_monthly = store("bi_monthly", marts.bi_monthly_fact(monthly))

    exported = {r["export"]: r["rows"] for r in
                publish_bi_exports(wide, monthly, clean, bi, bi_monthly, f"{folder}/exports")
                .collect()}
    for name in ("departments", "positions", "managers", "races"):
        counts[f"bi_{name}"] = exported[f"bi/{name}"]
    order = ["fact", "dim_department", "dim_manager", "dim_position", "dim_race",
             "bi_departments", "bi_positions", "bi_managers", "bi_races", "wide", "monthly",
             "bi_fact", "bi_monthly"]
    return spark.createDataFrame([(n, int(counts[n])) for n in order],
                                 "table_name string, rows bigint")


def read_exports(releases: Releases, number: int | None = None) -> dict[str, DataFrame]:
    """The exports of a release of the model by name, read back from their CSV files."""
    folder = releases.path(number)
    tables = {"showcase/wide": "wide", "showcase/monthly": "monthly", "bi/fact": "bi_fact", "bi/monthly": "bi_monthly"}
    schemas = {name: releases.table(f"tables/{table}", number).schema for name, table in tables.items()}
    schemas |= {name: "{} string, {} bigint".format(*_DIMENSION_NAMES[dim]) for name, dim in _DIMENSION_EXPORTS.items()}
    return {name: read_csv_export(releases.spark, f"{folder}/exports/{name}", schemas[name]) for name in EXPORTS}


def publish_bi_exports_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build one run of the model over ``data_dir`` and publish its eight CSV exports."""
    model = WorkforceModel.from_dir(spark, data_dir, as_of)
    with Releases(spark, work_path(spark, "exports")).new() as folder:
        write_table(model.wide, f"{folder}/wide")
        wide = spark.read.schema(model.wide.schema).parquet(f"{folder}/wide")
        monthly = attrition.monthly_attrition(wide)
        return publish_bi_exports(wide, monthly, model.clean_dimensions, marts.bi_employee_fact(wide),
                                  marts.bi_monthly_fact(monthly), folder)


def rebuild_workforce_model_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF
                                ) -> DataFrame:
    """Rebuild every table and export of ``data_dir`` under the session's checkpoint folder."""
    return rebuild_workforce_model(read_raw_employees(spark, data_dir),
                                   work_path(spark, "model"), as_of)
