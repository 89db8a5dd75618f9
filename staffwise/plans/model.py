"""One run of the workforce model: the chain from raw employees to BI tables.

``WorkforceModel`` builds each stage once, lazily, from one read of the raw
extract and one ``as_of``.  Row numbering materialises its tagged rows
(checkpointed into the session's checkpoint folder), so the numbered
dimensions are fixed once per run: the wide table, the BI fact and the clean
dimensions all see the same ids, and their real size decides how they are
joined.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.operators import attrition, features, marts, star
from staffwise.operators.cleaning import clean_employee_fact
from staffwise.schemas import FACT_COLUMNS, RAW_SCHEMA, WIDE_COLUMNS
from staffwise.sources import read_table

# The date the base extract describes; jobs default to it so that tenure and
# retention figures are reproducible.  Pass ``as_of`` for any other run date.
DEFAULT_AS_OF = "2023-12-31"


def read_raw_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw employee extract of ``data_dir``, in its declared 36-column schema."""
    return read_table(spark, data_dir, "raw_employees", schema=RAW_SCHEMA)


def event_table(fact: DataFrame) -> DataFrame:
    """Range-checked dates and event features of a fact (ids and dimensions not needed)."""
    return features.tenure_buckets(features.event_features(features.coerce_dates(fact)))


class WorkforceModel:
    """Lazily built stages of one run over ``raw`` with run date ``as_of``."""

    def __init__(self, raw: DataFrame, as_of=DEFAULT_AS_OF, num_partitions: int | None = None):
        self.raw = raw
        self.as_of = as_of
        self.spark = raw.sparkSession
        self.num_partitions = num_partitions

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> WorkforceModel:
        return cls(read_raw_employees(spark, data_dir), as_of)

    @cached_property
    def fact(self) -> DataFrame:
        """The clean employee fact with row ids."""
        return clean_employee_fact(self.raw, self.as_of, num_partitions=self.num_partitions)

    @cached_property
    def fact_lean(self) -> DataFrame:
        """The clean fact without row ids, for consumers that never read them."""
        return clean_employee_fact(self.raw, self.as_of, with_ids=False)

    @cached_property
    def fact_by_date(self) -> DataFrame:
        """The clean fact without row ids, for results that filter or group by its dates."""
        return clean_employee_fact(self.raw, self.as_of, with_ids=False, by_date=True)

    @cached_property
    def members(self) -> DataFrame:
        return star.dimension_members(self.fact_lean)

    @cached_property
    def hashed_dimensions(self) -> DataFrame:
        return star.hashed_dimensions(self.members)

    @cached_property
    def numbered_dimensions(self) -> DataFrame:
        """Dense ids per dimension, materialised once for the whole run."""
        return star.numbered_dimensions(self.members)

    @cached_property
    def clean_dimensions(self) -> DataFrame:
        return star.clean_dimensions(self.numbered_dimensions)

    def _wide(self, fact: DataFrame) -> DataFrame:
        joined = star.attach_dimension_ids(fact, self.numbered_dimensions)
        return event_table(joined)

    @cached_property
    def wide(self) -> DataFrame:
        """The 40-column analytics table."""
        return self._wide(self.fact).select(*WIDE_COLUMNS)

    @cached_property
    def wide_lean(self) -> DataFrame:
        """The analytics table without row ids (same rows)."""
        cols = [c for c in WIDE_COLUMNS if c not in ("id", "surrogate_id")]
        return self._wide(self.fact_by_date).select(*cols)

    @cached_property
    def events(self) -> DataFrame:
        """Event features without dimension ids, enough for monthly series."""
        cols = [c for c in FACT_COLUMNS if c not in ("id", "surrogate_id")]
        return event_table(self.fact_by_date.select(*cols))

    @cached_property
    def monthly(self) -> DataFrame:
        return attrition.monthly_attrition(self.events)

    @cached_property
    def bi(self) -> DataFrame:
        """The BI employee fact."""
        return marts.bi_employee_fact(self.wide)

    @cached_property
    def bi_lean(self) -> DataFrame:
        """The BI fact without row ids, for measures."""
        return marts.bi_employee_fact(self.wide_lean)

    @cached_property
    def wide_measures(self) -> DataFrame:
        """The analytics table for measures that read no row or dimension id.

        A dimension has every member, null included, so its ids are never null and take
        no part in the BI filter; constants stand for them and save four joins.
        """
        columns = {}
        for name, (id_col, name_col) in star.DIMENSION_COLUMNS.items():
            columns[id_col] = F.lit(0).cast("long")
            if name_col:
                columns[name_col] = F.col(star.DIMENSIONS[name])
        cols = [c for c in WIDE_COLUMNS if c not in ("id", "surrogate_id")]
        return event_table(self.fact_by_date.withColumns(columns)).select(*cols)

    @cached_property
    def bi_measures(self) -> DataFrame:
        """The BI fact for such measures."""
        return marts.bi_employee_fact(self.wide_measures)
