"""People who appear under more than one employee id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions import parse_mixed_date
from staffwise.operators.feed import employee_key
from staffwise.session import stored

PERSON = ["name", "date_of_birth"]


def people_with_several_ids(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per id of each person with several ids, and a flag per source that holds it.

    ``sources`` maps the name of each flag to rows with empid, employee_name and dob.  A person
    is a name, whose case and extra spaces don't matter, with a date of birth.  Rows without
    either, or without an id, are left out.
    """
    name = F.lower(F.regexp_replace(F.trim("employee_name"), " +", " "))

    def records(flag: str, rows: DataFrame) -> DataFrame:
        # the explode keeps filters on the date from parsing it again
        return rows.select(name.alias("name"), F.explode(F.array(parse_mixed_date("dob"))).alias("date_of_birth"),
                           employee_key().alias("employee_id"), *[F.lit(flag == other).alias(other) for other in sources])

    everything = reduce(DataFrame.unionByName, [records(*item) for item in sources.items()])
    usable = everything.where("name != '' AND date_of_birth IS NOT NULL AND employee_id IS NOT NULL")
    ids = stored(usable.groupBy(*PERSON, "employee_id").agg(*[F.bool_or(flag).alias(flag) for flag in sources]), "person-ids")
    several = ids.groupBy(*PERSON).agg(F.min("employee_id").alias("_first"), F.max("employee_id").alias("_last")).where("_first != _last")
    return ids.join(several, PERSON, "left_semi")
