"""Reading landing CSV files one physical line per record, with inferred column types.

This is the fast path for files known to hold no quoted newlines: every line
is parsed on its own, so any split of the lines can be parsed by any task and
nothing is scanned in file order. It behaves like Spark's CSV reader with
``header=True, inferSchema=True`` in permissive mode:

* the first non-blank line of each file is its header; blank lines are skipped;
* fields follow RFC 4180 within the line (quoted commas and doubled quotes);
  an empty field is NULL;
* a line whose field count differs from its header's is kept, its fields
  filled as far as they go, with its text in ``_corrupt_record``;
* each field's type is the narrowest of int, bigint, double and boolean that
  every non-NULL value fits, else string (a field with no value is string).

Lines are split into fields once. The same pass writes the fields and observes the
kinds of their values; only a single row of per-field bounds reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marquee.session import checkpoint_root
from marquee.sources.landing import clean_text, field_at, header_positions, record_fields
from marquee.sources.tables import EXPORT_FIELDS

CORRUPT_COLUMN = "_corrupt_record"

_INTEGER = r"^[+-]?[0-9]+$"
_BOOLEAN = ("true", "false")

# Value kinds: numeric kinds widen in order (int < bigint < double); boolean
# mixes with nothing; string takes every value that fits no other kind.
_KINDS = ("int", "bigint", "double", "boolean", "string")


def _kind(value: Column) -> Column:
    """Index in ``_KINDS`` of the narrowest kind of one non-NULL value."""
    integer = value.rlike(_INTEGER)
    return (
        F.when(integer & value.try_cast("int").isNotNull(), 0)
        .when(integer & value.try_cast("bigint").isNotNull(), 1)
        .when(value.try_cast("double").isNotNull(), 2)
        .when(F.lower(value).isin(*_BOOLEAN), 3)
        .otherwise(4)
    )


def line_fields(lines: DataFrame) -> DataFrame:
    """Per data line: export_file, line_no, the twelve fields as text, and _corrupt_record.

    A repeated line is a repeated record.
    """
    clean = lines.select("export_file", "line_no", clean_text().alias("text")).filter(F.trim("text") != "")
    first = clean.groupBy("export_file").agg(F.min("line_no").alias("header_line"), F.min_by("text", "line_no").alias("header"))
    names = record_fields(F.col("header"))
    headers = first.select("export_file", "header_line", F.size(names).alias("n_names"), header_positions(names).alias("pos"))
    data = clean.join(headers, "export_file").filter(F.col("line_no") > F.col("header_line"))
    split = data.select("export_file", "line_no", "text", "n_names", "pos", record_fields(F.col("text")).alias("fields"))
    return split.select(
        "export_file",
        "line_no",
        *[field_at(F.col("fields"), F.col(f"pos.{n}")).alias(n) for n in EXPORT_FIELDS],
        F.when(F.size("fields") != F.col("n_names"), F.col("text")).alias(CORRUPT_COLUMN),
    )


def with_types(fields: DataFrame, columns: tuple[str, ...] = EXPORT_FIELDS) -> tuple[DataFrame, dict[str, str]]:
    """The fields, computed once, and the narrowest type that every non-NULL value of each column fits."""
    seen = Observation()
    kinds = {c: F.when(F.col(c).isNotNull(), _kind(F.col(c))) for c in columns}
    checkpoint_root(fields.sparkSession)
    fields = fields.observe(seen, *[f(k).alias(f"{c} {n}") for c, k in kinds.items() for n, f in (("low", F.min), ("high", F.max))]).checkpoint()
    row = seen.get
    types = {}
    for c in columns:
        low, high = row.get(f"{c} low"), row.get(f"{c} high")
        if high is None or high == 4:
            types[c] = "string"
        elif high <= 2:
            types[c] = _KINDS[high]
        else:
            types[c] = "boolean" if low == 3 else "string"
    return fields, types


def _typed(value: Column, type_name: str) -> Column:
    if type_name == "boolean":
        return F.lower(value).try_cast("boolean")
    if type_name == "string":
        return value
    return value.try_cast(type_name)


def parse_line_mode(lines: DataFrame) -> DataFrame:
    """Landing records read one line each, with the twelve fields cast to their inferred types."""
    fields, types = with_types(line_fields(lines))
    return fields.select(
        "export_file",
        "line_no",
        *[_typed(F.col(c), types[c]).alias(c) for c in EXPORT_FIELDS],
        CORRUPT_COLUMN,
    )
