"""How titles changed over time: versions by source modification time, and what each export brought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import sql_text as S
from marquee.functions.text import is_missing
from marquee.sources.catalog_store import replace_table
from marquee.sources.tables import EXPORT_FIELDS, read_titles

#: The fields whose change makes a new version.
VERSION_FIELDS = EXPORT_FIELDS[1:]


def content_digest() -> Column:
    """A 128-bit digest of the version fields, in which NULL, case and white space count."""
    return F.unhex(F.md5(F.to_json(F.struct(*VERSION_FIELDS)).cast("binary")))


def title_history(titles: DataFrame) -> DataFrame:
    """One row per version of a title, with the time span in which it held at the source.

    Per id, records are taken in order of their modification time, whenever they
    arrived; of several with the same time, the last record counts. Neighbours with the
    same content are one version. The last version is current and has no end.

    Versions are told apart by digests, so no texts are sorted. They are fetched
    once, by record number, for the records that begin a version.
    """
    known = titles.filter(~is_missing("show_id")).select("show_id", "modified_at", "rec_no", content_digest().alias("content"))
    moments = known.groupBy("show_id", "modified_at").agg(F.max("rec_no").alias("rec_no"), F.max_by("content", "rec_no").alias("content"))
    in_time = Window.partitionBy("show_id").orderBy("modified_at")
    begins = moments.withColumn("before", F.lag("content").over(in_time)).filter(~F.col("content").eqNullSafe(F.col("before")))
    end = F.lead("modified_at").over(in_time)
    spans = begins.select(
        "rec_no",
        F.row_number().over(in_time).alias("version_no"),
        F.col("modified_at").alias("valid_from"),
        end.alias("valid_to"),
        end.isNull().alias("is_current"),
    )
    return spans.join(titles.select("rec_no", *EXPORT_FIELDS), "rec_no").select(
        "show_id", "version_no", "valid_from", "valid_to", "is_current", *VERSION_FIELDS
    )


def run_title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the history table with the history of all export records, and read it back."""
    return replace_table(title_history(read_titles(spark, tables_dir)), "title_history")


_FIELDS_SQL = ", ".join(f'"{c}"' for c in VERSION_FIELDS)
TITLE_HISTORY_SQL = f"""
WITH moments AS (
  SELECT * FROM titles WHERE {S.present('show_id')}
  QUALIFY row_number() OVER (PARTITION BY show_id, modified_at ORDER BY rec_no DESC) = 1
),
begins AS (
  SELECT * FROM moments
  QUALIFY row({_FIELDS_SQL}) IS DISTINCT FROM lag(row({_FIELDS_SQL})) OVER (PARTITION BY show_id ORDER BY modified_at)
)
SELECT show_id, CAST(row_number() OVER w AS INTEGER) AS version_no, modified_at AS valid_from,
       lead(modified_at) OVER w AS valid_to, lead(modified_at) OVER w IS NULL AS is_current, {_FIELDS_SQL}
FROM begins WINDOW w AS (PARTITION BY show_id ORDER BY modified_at)
"""


def export_change_report(titles: DataFrame) -> DataFrame:
    """Per export file: records that are new, changed or mere repeats, the changed fields, and ids known so far.

    The records of an id are compared in order of arrival. Records without an id
    count only in ``n_rows``. Texts are compared by 64-bit hashes, one per field, so
    that only these are sorted. The number of known ids adds up over one row per file.
    """
    marks = [F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) for c in VERSION_FIELDS]
    slim = titles.select("export_file", "rec_no", "show_id", F.array(*marks).alias("marks"))
    before = F.lag("marks").over(Window.partitionBy("show_id").orderBy("rec_no"))
    followed = slim.filter(~is_missing("show_id")).withColumn("before", before)
    differs = [~F.col("marks")[i].eqNullSafe(F.col("before")[i]) for i in range(len(VERSION_FIELDS))]
    is_new = F.col("before").isNull()
    compared = followed.select("export_file", is_new.alias("is_new"), *[(~is_new & d).alias(c) for c, d in zip(VERSION_FIELDS, differs, strict=True)])
    changed = F.greatest(*VERSION_FIELDS)
    kinds = compared.groupBy("export_file").agg(
        F.count_if("is_new").alias("n_new"),
        F.count_if(changed).alias("n_changed"),
        F.count_if(~F.col("is_new") & ~changed).alias("n_repeated"),
        *[F.count_if(c).alias(c) for c in VERSION_FIELDS],
    )
    files = titles.groupBy("export_file").agg(F.count("*").alias("n_rows"), F.min("rec_no").alias("first_record"))
    fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(0)).alias("n_rows")) for c in VERSION_FIELDS])
    joined = files.join(kinds, "export_file", "left").withColumns({n: F.coalesce(n, F.lit(0)) for n in ("n_new", "n_changed", "n_repeated")})
    return joined.select(
        "export_file",
        "n_rows",
        "n_new",
        "n_changed",
        "n_repeated",
        F.filter(fields, lambda f: f["n_rows"] > 0).alias("changed_fields"),
        F.sum("n_new").over(Window.orderBy("first_record")).alias("n_known"),
    )


def run_export_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every export file brought."""
    return export_change_report(read_titles(spark, tables_dir))


_CHANGED_SQL = {c: f'"{c}" IS DISTINCT FROM lag("{c}") OVER (PARTITION BY show_id ORDER BY rec_no)' for c in VERSION_FIELDS}
EXPORT_CHANGE_REPORT_SQL = f"""
WITH known AS (
  SELECT export_file, row_number() OVER (PARTITION BY show_id ORDER BY rec_no) = 1 AS is_new,
         list_filter([{', '.join(f"CASE WHEN {d} THEN '{c}' END" for c, d in _CHANGED_SQL.items())}], lambda x: x IS NOT NULL) AS changed
  FROM titles WHERE {S.present('show_id')}
),
kinds AS (
  SELECT export_file, count_if(is_new) AS n_new, count_if(NOT is_new AND len(changed) > 0) AS n_changed,
         count_if(NOT is_new AND len(changed) = 0) AS n_repeated,
         {', '.join(f"count_if(NOT is_new AND list_contains(changed, '{c}')) AS n{i}" for i, c in enumerate(VERSION_FIELDS))}
  FROM known GROUP BY export_file
),
files AS (SELECT export_file, count(*) AS n_rows, min(rec_no) AS first_record FROM titles GROUP BY export_file)
SELECT f.export_file, f.n_rows, CAST(coalesce(n_new, 0) AS BIGINT) AS n_new, CAST(coalesce(n_changed, 0) AS BIGINT) AS n_changed,
       CAST(coalesce(n_repeated, 0) AS BIGINT) AS n_repeated,
       list_filter([{', '.join(f"{{'column_name': '{c}', 'n_rows': CAST(coalesce(n{i}, 0) AS BIGINT)}}" for i, c in enumerate(VERSION_FIELDS))}],
                   lambda x: x.n_rows > 0) AS changed_fields,
       CAST(sum(coalesce(n_new, 0)) OVER (ORDER BY first_record) AS BIGINT) AS n_known
FROM files f LEFT JOIN kinds k USING (export_file)
"""
