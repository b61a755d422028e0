"""Director collaboration: co-credited pairs and collaboration clusters.

Both start from the director bridge restricted to credits with an id and a
non-empty name, taken as a set of distinct (show_id, director_name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import sql_text as S
from marquee.functions.text import null_if_missing
from marquee.operators.credits import director_items
from marquee.operators.graph import connected_components
from marquee.session import checkpoint_root
from marquee.sources.tables import read_titles


def credited_names(titles: DataFrame) -> DataFrame:
    """Distinct (show_id, director_name) of credits with an id and a non-empty name."""
    items = director_items(titles).select(null_if_missing("show_id").alias("show_id"), "director_name")
    return items.filter(F.col("show_id").isNotNull() & (F.col("director_name") != "")).distinct()


def _stored_names(titles: DataFrame) -> DataFrame:
    """The credited names, computed once for the several uses that follow."""
    checkpoint_root(titles.sparkSession)
    return credited_names(titles).checkpoint()


def director_pairs(titles: DataFrame) -> DataFrame:
    """Pairs of names credited on the same show id, with the number of ids they share.

    A self equi-join on show_id restricted to director_a < director_b: the work
    is proportional to the pairs that exist, the size of the answer.
    """
    names = _stored_names(titles)
    a = names.select("show_id", F.col("director_name").alias("director_a"))
    b = names.select("show_id", F.col("director_name").alias("director_b"))
    pairs = a.join(b, "show_id").filter(F.col("director_a") < F.col("director_b"))
    return pairs.groupBy("director_a", "director_b").agg(F.count(F.lit(1)).alias("n_titles"))


def run_director_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-credited director pairs and their shared titles."""
    return director_pairs(read_titles(spark, tables_dir))


_NAMES_SQL = f"""
WITH {S.director_items_cte()},
credits AS (SELECT DISTINCT {S.nullif_missing('show_id')} AS show_id, title, director_name, content_type FROM items),
names AS (SELECT DISTINCT show_id, director_name FROM credits WHERE show_id IS NOT NULL AND director_name <> '')
"""

DIRECTOR_PAIRS_SQL = (
    _NAMES_SQL
    + """SELECT a.director_name AS director_a, b.director_name AS director_b, count(*) AS n_titles
FROM names a JOIN names b ON a.show_id = b.show_id AND a.director_name < b.director_name
GROUP BY 1, 2"""
)


def collaboration_groups(titles: DataFrame) -> DataFrame:
    """Each director's collaboration cluster: (director_name, group_id, group_size).

    Links are stars, not pairs: every name on a title is linked to the title's
    smallest name, which gives the same components with edges linear in the
    credits. group_id is the smallest name of the cluster in binary order.
    """
    names = _stored_names(titles)
    hub = names.groupBy("show_id").agg(F.min("director_name").alias("hub"))
    edges = names.join(hub, "show_id").select(F.col("director_name").alias("src"), F.col("hub").alias("dst"))
    labels = connected_components(names.select(F.col("director_name").alias("node")), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("director_name"), F.col("component").alias("group_id"), "group_size"
    )


def run_director_collaboration_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collaboration clusters of directors linked by co-directing."""
    return collaboration_groups(read_titles(spark, tables_dir))
