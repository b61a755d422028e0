"""SQL text for the missing-value, strip and year rules, for reference queries in plain SQL.

These build the same rules as :mod:`marquee.functions.text` and
:mod:`marquee.functions.numeric` as portable SQL (they run on Spark SQL and on
DuckDB), so each job can carry an independent SQL statement of what it returns.
"""

from __future__ import annotations

from marquee.functions.numeric import PLAIN_DECIMAL
from marquee.functions.text import NULL_TOKENS, STRIP_CLASS, WHITE_SPACE_CLASS


def sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


TOKENS_SQL = "(" + ", ".join(sql_literal(t) for t in NULL_TOKENS) + ")"


def missing(col: str) -> str:
    """SQL predicate: NULL or a null token."""
    return f"({col} IS NULL OR {col} IN {TOKENS_SQL})"


def present(col: str) -> str:
    return f"NOT {missing(col)}"


def nullif_missing(col: str) -> str:
    return f"(CASE WHEN {missing(col)} THEN NULL ELSE {col} END)"


def strip(col: str, char_class: str = STRIP_CLASS) -> str:
    """SQL: remove outer whitespace (DuckDB needs the global flag)."""
    return f"regexp_replace({col}, '^{char_class}+|{char_class}+$', '', 'g')"


def strip_white_space(col: str) -> str:
    return strip(col, WHITE_SPACE_CLASS)


def year_value(col: str) -> str:
    """SQL: the plain decimal number written by the stripped text, else NULL."""
    s = strip(col)
    return f"(CASE WHEN regexp_matches({s}, '{PLAIN_DECIMAL}') THEN TRY_CAST({s} AS DOUBLE) END)"


def year_int(col: str) -> str:
    return f"TRY_CAST(trunc({year_value(col)}) AS INTEGER)"


def kept_show(prefix: str = "") -> str:
    """SQL predicate of the full-style show filter."""
    p = prefix
    return (
        f"({present(p + 'show_id')} AND {present(p + 'title')} "
        f"AND coalesce({year_value(p + 'release_year')} > 1900, false))"
    )


def clean_show_select(prefix: str = "") -> str:
    """SQL select list of the cleaned show columns."""
    p = prefix
    return (
        f"{p}rec_no AS rec_no, {nullif_missing(p + 'show_id')} AS show_id, {nullif_missing(p + 'type')} AS type, "
        f"{nullif_missing(p + 'title')} AS title, {year_int(nullif_missing(p + 'release_year'))} AS release_year, "
        f"coalesce({nullif_missing(p + 'rating')}, 'Not Rated') AS rating, "
        f"{nullif_missing(p + 'duration')} AS duration, "
        f"coalesce({nullif_missing(p + 'listed_in')}, 'Unknown') AS listed_in, "
        f"{nullif_missing(p + 'description')} AS description"
    )


def director_items_cte() -> str:
    """SQL CTE ``items``: rec_no, pos (0-based), show_id, director_name, title, content_type."""
    return f"""items AS (
  SELECT rec_no, pos - 1 AS pos, show_id, {strip('item')} AS director_name, title, content_type
  FROM (
    SELECT rec_no, show_id, {nullif_missing('title')} AS title, {nullif_missing('type')} AS content_type,
           unnest(string_split(director, ',')) AS item,
           generate_subscripts(string_split(director, ','), 1) AS pos
    FROM titles WHERE {present('director')}
  )
)"""


def catalog_ctes() -> str:
    """SQL CTEs ending in ``catalog``: first clean show record and first-listed director per id."""
    return f"""{director_items_cte()},
shows AS (SELECT {clean_show_select()} FROM titles WHERE {kept_show()}),
first_show AS (
  SELECT * FROM shows QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY rec_no) = 1
),
first_credit AS (
  SELECT show_id, director_name, content_type FROM items WHERE show_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY rec_no, pos) = 1
),
catalog AS (
  SELECT s.show_id, s.type, s.title, s.release_year, s.rating, s.duration, s.listed_in, s.description,
         CASE WHEN c.show_id IS NULL OR {missing('c.director_name')} THEN 'Unknown Director'
              ELSE c.director_name END AS director_name,
         c.content_type AS content_type
  FROM first_show s LEFT JOIN first_credit c ON s.show_id = c.show_id
)"""
