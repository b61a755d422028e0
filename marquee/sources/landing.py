"""Parsing landing CSV files stored one physical line per row.

Landing files arrive as rows of (export_file, line_no, line). A record may
span lines when a quoted field holds a newline, so the parser must know, for
every line, whether it starts inside a quoted field. That state depends on
every earlier line of the file; it is computed as a parallel prefix scan:

1. each line gets its *transition*: the quote state at its end when it starts
   outside quotes and when it starts inside (two regular expressions);
2. transitions are composed with running window aggregates, first within
   fixed-size blocks of lines and then across the (few) block summaries, so
   even a very large file is scanned by many tasks, never by one;
3. lines that start outside quotes start a record; the lines of one record are
   joined with newlines and split into fields by a single regular expression
   that follows RFC 4180 (quoted fields, doubled quotes, embedded newlines).

Fields are mapped to the twelve export fields by the file's header names.
Everything stays in Spark SQL expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import is_missing
from marquee.session import checkpoint_root
from marquee.sources.tables import EXPORT_FIELDS

# Lines per block of the two-level prefix scan.
BLOCK_LINES = 65_536

# Quoted-field pieces, written as unrolled loops so long text never recurses deeply.
_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
_CLOSED = rf'"{_QUOTED_BODY}"[^,]*+'
_FIELD = rf'(?:{_CLOSED}|[^",][^,]*+|)'
# From outside quotes, the line ends inside an unterminated quoted field.
_ENDS_OPEN_FROM_OUTSIDE = rf'^(?:{_FIELD},)*+"{_QUOTED_BODY}$'
# From inside quotes: the field never closes on this line, or closes and a later field opens.
_STAYS_OPEN_FROM_INSIDE = rf"^{_QUOTED_BODY}$"
_REOPENS_FROM_INSIDE = rf'^{_QUOTED_BODY}"[^,]*+,(?:{_FIELD},)*+"{_QUOTED_BODY}$'
# One field of a whole record (the record is prefixed with a comma, so every
# match consumes at least that comma), including an unterminated last field.
_RECORD_FIELD = rf',({_CLOSED}|"{_QUOTED_BODY}\z|[^",][^,]*+|)'
_CLOSED_PARTS = rf'(?s)^"({_QUOTED_BODY})"(.*)$'

REJECT_BAD_HEADER = "bad_header"
REJECT_UNTERMINATED = "unterminated_quote"
REJECT_FIELD_COUNT = "field_count"
REJECT_MISSING_ID = "missing_show_id"


def clean_text() -> Column:
    """A line's text without one trailing CR, and without a BOM on line 1."""
    no_cr = F.regexp_replace("line", r"\r\z", "")
    return F.when(F.col("line_no") == 1, F.regexp_replace(no_cr, r"\A\x{FEFF}", "")).otherwise(no_cr)


def _clean_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line_no) with its clean text."""
    return lines.dropDuplicates(["export_file", "line_no"]).select("export_file", "line_no", clean_text().alias("text"))


def _materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, its lineage cut.

    The quote states and the assembled records each feed several later steps;
    without the cut every consumer would recompute the scans and windows that
    produced them, and a lost executor would force the whole chain again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _state_after(dep: Column, val: Column, start: Column) -> Column:
    """Quote state after a composed run of lines: ``val`` if it is constant, else start XOR val."""
    return F.when(dep, F.pmod(start + val, F.lit(2))).otherwise(val)


def _compose(df: DataFrame, part: list[str], order: str, is_const: Column, const_val: Column, flip: Column) -> DataFrame:
    """Add the running composition of transitions as columns ``dep`` and ``val``.

    A transition is constant (its value) or depends on the start state (flips
    when ``flip`` is 1). The composition up to a row is constant as soon as a
    constant one occurred: its value XOR the flips after it; otherwise it is
    the start state XOR all flips so far.
    """
    upto = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_flips = df.withColumns({"_flips": F.sum(flip).over(upto), "_const": is_const, "_cval": const_val})
    last_const = F.last(
        F.when(F.col("_const"), F.struct(F.col("_flips").alias("f"), F.col("_cval").alias("v"))), ignorenulls=True
    ).over(upto)
    with_last = with_flips.withColumn("_lc", last_const)
    dep = F.col("_lc").isNull()
    val = F.when(dep, F.pmod(F.col("_flips"), F.lit(2))).otherwise(
        F.pmod(F.col("_lc.v") + F.col("_flips") - F.col("_lc.f"), F.lit(2))
    )
    return with_last.withColumns({"dep": dep, "val": val}).drop("_flips", "_const", "_cval", "_lc")


def _line_states(lines: DataFrame, block_lines: int) -> DataFrame:
    """Per line: quote state before it (0 outside, 1 inside) and after it."""
    s0 = F.col("text").rlike(_ENDS_OPEN_FROM_OUTSIDE).cast("int")
    s1 = (F.col("text").rlike(_STAYS_OPEN_FROM_INSIDE) | F.col("text").rlike(_REOPENS_FROM_INSIDE)).cast("int")
    base = lines.withColumns({"blk": F.floor((F.col("line_no") - 1) / block_lines), "s0": s0, "s1": s1})
    is_const = F.col("s0") == F.col("s1")
    flip = F.when(~is_const & (F.col("s0") == 1), 1).otherwise(0)
    in_block = _compose(base, ["export_file", "blk"], "line_no", is_const, F.col("s0"), flip)

    summary = in_block.groupBy("export_file", "blk").agg(
        F.max_by(F.struct("dep", "val"), "line_no").alias("b")
    )
    b_const = ~F.col("b.dep")
    b_flip = F.when(F.col("b.dep"), F.col("b.val")).otherwise(0)
    composed = _compose(summary, ["export_file"], "blk", b_const, F.col("b.val"), b_flip)
    after_block = _state_after(F.col("dep"), F.col("val"), F.lit(0))
    block_start = composed.select(
        "export_file",
        "blk",
        F.coalesce(
            F.lag(after_block).over(Window.partitionBy("export_file").orderBy("blk")), F.lit(0)
        ).alias("blk_start"),
    )
    states = in_block.join(block_start, ["export_file", "blk"])
    after = _state_after(F.col("dep"), F.col("val"), F.col("blk_start"))
    prev = F.lag(F.col("_after")).over(Window.partitionBy("export_file", "blk").orderBy("line_no"))
    return states.withColumn("_after", after).select(
        "export_file",
        "blk",
        "line_no",
        "text",
        F.coalesce(prev, F.col("blk_start")).alias("before"),
        F.col("_after").alias("after"),
    )


def _decode_field(f: Column) -> Column:
    """The value of one raw field: quotes removed, doubled quotes undone, junk after the quote kept."""
    closed = f.rlike(_CLOSED_PARTS)
    inner = F.regexp_extract(f, _CLOSED_PARTS, 1)
    tail = F.regexp_extract(f, _CLOSED_PARTS, 2)
    open_rest = F.substr(f, F.lit(2))
    return (
        F.when(~f.startswith('"'), f)
        .when(closed, F.concat(_unquote(inner), tail))
        .otherwise(_unquote(open_rest))
    )


def _unquote(s: Column) -> Column:
    return F.regexp_replace(s, '""', '"')


def record_fields(text: Column) -> Column:
    """The decoded fields of one CSV record's text, in order (an empty text gives one empty field)."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_RECORD_FIELD), 1), _decode_field)


def parse_landing_records(lines: DataFrame, block_lines: int = BLOCK_LINES, open_text: bool = True) -> DataFrame:
    """Every record of every landing file, the header included.

    Columns: export_file, rec_index (1 = header), line_no of the first line,
    fields (decoded, in file order), unterminated. A record whose quoted field never
    closes runs to the end of its file, which may be very long. Without
    ``open_text`` only the first line of such a record is read.
    """
    states = _materialized(_line_states(_clean_lines(lines), block_lines))
    starts = (F.col("before") == 0) & (F.col("text") != "")
    continues = F.col("before") == 1
    kept = states.filter(starts | continues)
    # Record start line for every kept line: running max within the block, then across blocks.
    upto = Window.partitionBy("export_file", "blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    marked = kept.withColumns(
        {
            "start": F.when(starts, F.col("line_no")),
            "n_starts": F.sum(starts.cast("int")).over(upto),
            "start_in_blk": F.max(F.when(starts, F.col("line_no"))).over(upto),
        }
    )
    per_block = marked.groupBy("export_file", "blk").agg(
        F.max("start").alias("blk_last_start"), F.count("start").alias("blk_starts")
    )
    before_blk = Window.partitionBy("export_file").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "export_file",
        "blk",
        F.max("blk_last_start").over(before_blk).alias("prev_start"),
        F.coalesce(F.sum("blk_starts").over(before_blk), F.lit(0)).alias("prev_starts"),
    )
    placed = marked.join(offsets, ["export_file", "blk"]).select(
        "export_file",
        "line_no",
        "text",
        F.coalesce(F.col("start_in_blk"), F.col("prev_start")).alias("record_line"),
        (F.col("prev_starts") + F.col("n_starts")).alias("rec_index"),
    )
    ends = states.groupBy("export_file").agg(
        F.max_by("after", "line_no").alias("ends_open"), F.max(F.when(starts, F.col("line_no"))).alias("last_record")
    )
    is_open = (F.col("ends_open") == 1) & (F.col("record_line") == F.col("last_record"))
    parts = placed.filter(F.col("record_line").isNotNull()).join(ends, "export_file").withColumn("unterminated", is_open)
    if not open_text:
        parts = parts.filter(~F.col("unterminated") | (F.col("line_no") == F.col("record_line")))
    grouped = parts.groupBy("export_file", "record_line", "unterminated").agg(
        F.min("rec_index").alias("rec_index"),
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"),
    )
    text = F.array_join(F.transform("parts", lambda p: p["text"]), "\n")
    records = grouped.select(
        "export_file",
        "rec_index",
        F.col("record_line").alias("line_no"),
        record_fields(text).alias("fields"),
        "unterminated",
    )
    return _materialized(records)


def split_header(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`parse_landing_records` into (data records, headers)."""
    headers = records.filter(F.col("rec_index") == 1).select("export_file", F.col("fields").alias("names"))
    return records.filter(F.col("rec_index") > 1), headers


def parse_landing_lines(
    lines: DataFrame, block_lines: int = BLOCK_LINES, open_text: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Parse landing lines into (records, headers).

    records: export_file, rec_index (2 = first data record), line_no of the
    first line, fields (decoded, in file order), unterminated. headers:
    export_file, names.
    """
    return split_header(parse_landing_records(lines, block_lines, open_text))


def _header_ok(names: Column) -> Column:
    expected = F.array(*[F.lit(n) for n in EXPORT_FIELDS])
    return (
        names.isNotNull()
        & (F.size(names) == len(EXPORT_FIELDS))
        & (F.size(F.array_distinct(names)) == len(EXPORT_FIELDS))
        & (F.size(F.array_except(expected, names)) == 0)
    )


def parse_export_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Parsed records with the twelve export fields taken by header name.

    Columns: export_file, record_no (from 1), line_no, n_fields, unterminated,
    the twelve fields (NULL when the header lacks the name, the record is too
    short or the field is empty), and header_ok for the file.
    """
    return export_fields(*parse_landing_lines(lines, block_lines))


def header_positions(names: Column) -> Column:
    """Per export field, its 1-based position among a header's ``names``, NULL when absent."""
    return F.struct(*[F.nullif(F.array_position(names, n), F.lit(0)).cast("int").alias(n) for n in EXPORT_FIELDS])


def field_at(fields: Column, position: Column) -> Column:
    """The field at ``position`` (NULL position, out of range or empty text gives NULL)."""
    return F.nullif(F.try_element_at(fields, position), F.lit(""))


def export_fields(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Map parsed records to the twelve export fields by their file's header names.

    Field positions are worked out once per file on the (small) header side,
    so each record only indexes into its array.
    """
    per_file = headers.select(
        "export_file", header_positions(F.col("names")).alias("pos"), _header_ok(F.col("names")).alias("header_ok")
    )
    joined = records.join(per_file, "export_file", "left")
    return joined.select(
        "export_file",
        (F.col("rec_index") - 1).cast("long").alias("record_no"),
        F.col("line_no").cast("long").alias("line_no"),
        F.size("fields").cast("int").alias("n_fields"),
        "unterminated",
        *[field_at(F.col("fields"), F.col(f"pos.{n}")).alias(n) for n in EXPORT_FIELDS],
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
    )


def header_status(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Per file of ``files``: whether its header names exactly the twelve export fields.

    A file without a header record (blank throughout) fails.
    """
    return files.join(headers, "export_file", "left").select("export_file", _header_ok(F.col("names")).alias("header_ok"))


def record_reject_reason(rec: DataFrame) -> Column:
    """First failing rule of a record in a file with a good header, else NULL."""
    return (
        F.when(F.col("unterminated"), F.lit(REJECT_UNTERMINATED))
        .when(F.col("n_fields") != len(EXPORT_FIELDS), F.lit(REJECT_FIELD_COUNT))
        .when(is_missing("show_id"), F.lit(REJECT_MISSING_ID))
    )
