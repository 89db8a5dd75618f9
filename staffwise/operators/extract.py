"""CSV drop files, one row per physical line, parsed into the raw employee schema.

Lines are split with built-in expressions, so a malformed line is set aside
with a reason instead of aborting the load:

* line 1 of each file is the header and is skipped, as are lines empty after
  removing one trailing carriage return;
* fields are separated by commas outside double quotes; inside quotes a comma
  is text and a doubled quote stands for one quote;
* an empty unquoted field is null, a quoted empty field is empty text, and
  other text is kept exactly;
* a line is good when it has exactly 36 fields and every integer column is
  null or an optional sign followed by digits within int range.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.schemas import RAW_COLUMNS, RAW_NAMES

QUOTED_FIELD = r'(?s)\A"(.*)"\z'
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# Separators between fields become ESCAPE + "b"; an ESCAPE in the text itself
# becomes ESCAPE + "a" meanwhile, so that it can't divide a field.
ESCAPE = "\x01"


def _split_fields(text: Column) -> Column:
    """The raw fields of a line; commas after an unclosed quote are text.

    Of the pieces between quotes, every other one lies outside them.
    """
    pieces = F.split(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + "a")), '"', -1)
    marked = F.transform(pieces, lambda piece, i: F.when(
        i % 2 == 0, F.replace(piece, F.lit(","), F.lit(ESCAPE + "b"))).otherwise(piece))
    fields = F.split(F.array_join(marked, '"'), ESCAPE + "b", -1)
    return F.transform(fields, lambda x: F.replace(x, F.lit(ESCAPE + "a"), F.lit(ESCAPE)))


def _field_value(raw: Column) -> Column:
    """Unquote one raw field: '' -> null, '"a""b"' -> 'a"b', anything else as is."""
    quoted = raw.rlike(QUOTED_FIELD)
    inner = F.regexp_replace(F.regexp_extract(raw, QUOTED_FIELD, 1), '""', '"')
    return F.when(raw == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(raw)


def _bad_integer(raw: Column) -> Column:
    """A raw field that is neither null nor an int: sign and digits within int range."""
    value = _field_value(raw)
    return value.isNotNull() & ~(value.rlike(INTEGER_TEXT) & value.try_cast("int").isNotNull())


@lru_cache(maxsize=8)
def _parse_expressions(columns: tuple[tuple[str, str], ...]) -> tuple[Column, ...]:
    """Output expressions over the split parts, built once per column layout."""
    parts = F.col("_parts")
    n = len(columns)
    int_positions = [i for i, (_, kind) in enumerate(columns) if kind == "int"]
    int_parts = F.array(*[F.get(parts, F.lit(i)) for i in int_positions])
    reason = (F.when(F.size(parts) != n, F.lit("field_count"))
              .when(F.exists(int_parts, _bad_integer), F.lit("bad_integer")))
    typed = []
    for i, (name, kind) in enumerate(columns):
        value = _field_value(F.get(parts, F.lit(i)))
        typed.append((value.try_cast("int") if kind == "int" else value).alias(name))
    return (F.size(parts).cast("int").alias("fields"), reason.alias("reason"), *typed)


def parse_extract_lines(lines: DataFrame, columns: list[tuple[str, str]] = RAW_COLUMNS
                        ) -> DataFrame:
    """Parse every data line; adds ``fields``, ``reason`` (null for good lines) and typed columns.

    Header lines and empty lines are dropped here.  The result keeps
    ``file_name``, ``line_no`` and ``line``.  Every output column is an
    expression over the split parts, so a filter on ``reason`` stays small
    when the optimizer pushes it below the projection.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    # The split comes out of a one-element explode: a filter on the parsed
    # columns cannot be pushed below a generator, so each line is split once
    # instead of once per reference to its parts.
    data = lines.where((F.col("line_no") != 1) & (text != "")).select(
        "file_name", "line_no", "line",
        F.explode(F.array(_split_fields(text))).alias("_parts"))
    return data.select("file_name", "line_no", "line", *_parse_expressions(tuple(columns)))


def good_lines(parsed: DataFrame) -> DataFrame:
    """Loaded rows: file, line number and the 36 raw columns."""
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *RAW_NAMES)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: every malformed data line with its field count and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "fields", "reason")
