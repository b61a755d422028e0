"""Groups of near-copies: an exact join of documents by the Jaccard similarity of their shingles.

Two documents link when the sets of their ``width``-word shingles overlap by at
least ``percent`` of their union. Nothing is sampled or capped, so every link
counts; what is avoided is repeated work:

* Documents with equal sets are one node from the start.
* Similar sets must share one of their first few shingles, in any order that
  all sets agree on. Putting rare shingles first keeps the lists of documents
  behind each shingle short. The order comes from counts of all documents'
  shingles in a fixed number of buckets.
* Similar sets share several of those shingles. A set that shares fewer, with
  all others together, links with none and is left out.
* A list is skipped when all its sets also share their previous listed shingle,
  or when another list has the same sets: they are compared there.
* Within a list, each set's overlaps with all others are derived from those of
  the set before it: only the shingles in which the two differ are looked up.
  Thousands of edited copies of one text thus cost little more than one.

Lists that have sets in common, directly or through other lists, are compared
together, so that each set travels once. Where that would be too much for a
task, lists stay apart, and those of more than ``BLOCK_SETS`` sets are dealt to
several tasks, a pair of blocks to each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm import texts
from marquee.llm.cluster import free_name, split_by_key, stored
from marquee.operators.graph import connected_components
from marquee.session import share_code
from marquee.sources.tables import table_path

BUCKETS = 1 << 18
#: Sets that one task compares at a time, at most, and the shingles of a group of lists.
BLOCK_SETS = 1024
GROUP_SHINGLES = 4_000_000


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text its distinct shingles, sorted; shorter texts are one shingle, empty ones none."""
    for block in texts.blocks(column):
        words = texts.find_words(block, texts.SPACED)
        hashes = texts.fingerprints(block, words, texts.SPACED)
        shingles = texts.windows(hashes, width)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if b - a >= width:
                found = np.sort(shingles[a : b - width + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield texts.windows(hashes[a:b], b - a) if b > a else hashes[:0]


def _signature(found: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int(texts.mix(np.array([texts.mix(found).sum(dtype=np.uint64) + np.uint64(len(found))]))[0])


def _signed(values: list[int]) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def _bucket_counts(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """In how many documents the shingles of each bucket occur; BUCKETS numbers at any input size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for found in shingle_sets(batch.column(0), width):
                np.add.at(total, found & np.uint64(BUCKETS - 1), 1)
        seen = np.flatnonzero(total)
        yield pa.record_batch({"bucket": seen.astype(np.int32), "n": total[seen]})

    rows = docs.select(text).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS, np.int64)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def _common(size: int) -> int:
    """How many of their first shingles two linked sets must share, if the smaller has this size."""
    return size * 4 // 100 + 1


def _prefix_length(size: int, percent: int) -> int:
    """So many first shingles of a set make sure that it shares enough of them with a linked one."""
    return min(size, size - math.ceil(size * percent / 100) + _common(size))


def _summaries(docs: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """Per document: doc (its id), text_key (its text's xxhash64), n shingles, set (the set's name), first.

    ``first`` holds the set's rarest shingles, where a task meets the set for the
    first time. It is empty for the copies that follow, so that thousands of them
    don't travel.
    """
    counts = docs.sparkSession.sparkContext.broadcast(_bucket_counts(docs, text, width))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in batches:
            sizes, names, first = [], [], []
            for found in shingle_sets(batch.column(1), width):
                name = _signature(found)
                sizes.append(len(found))
                names.append(name)
                if name in met or not len(found):
                    first.append(np.zeros(0, np.int64))
                    continue
                met.add(name)
                rare = np.lexsort((found, counts.value[found & np.uint64(BUCKETS - 1)]))
                first.append(found[rare[: _prefix_length(len(found), percent)]].view(np.int64))
            ends = np.cumsum([0, *map(len, first)], dtype=np.int32)
            values = np.concatenate(first) if first else np.zeros(0, np.int64)
            yield pa.record_batch(
                {"doc": batch.column(0), "text_key": batch.column(2), "n": np.array(sizes, np.int64), "set": _signed(names), "first": pa.ListArray.from_arrays(ends, values)}
            )

    columns = docs.select(F.col(doc_id).cast("long").alias("doc"), text, F.xxhash64(text).alias("text_key"))
    return columns.mapInArrow(summarise, "doc bigint, text_key bigint, n bigint, set bigint, first array<bigint>")


def _lists(summaries: DataFrame, percent: int) -> DataFrame:
    """The lists worth comparing, one row per shingle and set: shingle, set, n, members."""
    # Copies of a set from several tasks meet at its shingles and are dropped there.
    rows = summaries.select("set", "n", F.explode("first").alias("shingle")).repartition("shingle").distinct()
    of_shingle, of_set = Window.partitionBy("shingle"), Window.partitionBy("set")
    members = F.count("*").over(of_shingle)
    shared = rows.withColumn("members", members).filter("members > 1")
    # The smallest set that this one can link with sets the number of shingles to share.
    enough = F.floor(F.ceil(F.col("n") * percent / 100) * 4 / 100) + 1
    able = shared.withColumn("held", F.count("*").over(of_set)).filter(F.col("held") >= enough)
    again = able.withColumn("members", members).filter("members > 1")
    content = F.xxhash64(F.bit_xor("set").over(of_shingle), F.min("set").over(of_shingle), "members")
    named = again.withColumn("content", content)
    # Linked sets share many lists, so each may do without its last few in a common
    # order. Lists that sets share by chance have few others like them and come last.
    # The order is one number, as all rows carry it: lists like this one, then its
    # size, both in steps of a sixteenth of a doubling, then what it holds.
    alike = F.count("*").over(Window.partitionBy("content")) / F.col("members")
    alike, listed = (F.least(F.floor(16 * F.log2(x)), F.lit(1023)) for x in (alike, F.col("members")))
    place = F.shiftrightunsigned("content", 21) - F.shiftleft(alike * 1024 + listed, 43)
    named = named.withColumn("place", place).select("shingle", "set", "n", "place")
    order = of_set.orderBy("place", "shingle")
    ranked = named.withColumns({"rank": F.row_number().over(order), "held": F.count("*").over(of_set)})
    needed = ranked.filter(F.col("rank") <= F.col("held") - enough + 1)
    needed = needed.withColumn("members", members).filter("members > 1")
    chained = needed.withColumn("before", F.lag("shingle").over(order))
    known = F.min("before").over(of_shingle).eqNullSafe(F.max("before").over(of_shingle)) & (F.count("before").over(of_shingle) == F.col("members"))
    fresh = chained.withColumn("compared", known).filter("not compared")
    # Of lists with the same sets, one is enough.
    return fresh.withColumn("content", content).withColumn("chosen", F.min("shingle").over(Window.partitionBy("content"))).filter("chosen = shingle").select("shingle", "set", "n", "members")


def linked_members(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the lowest number of a set that it reaches by links within the list."""
    sizes = np.array([len(s) for s in sets])
    root = np.arange(len(sets))
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    overlap, last = np.zeros(len(sets), np.int64), tokens[:0]

    def holders(changed: np.ndarray) -> np.ndarray:
        left, right = np.searchsorted(tokens, changed, "left"), np.searchsorted(tokens, changed, "right")
        return np.concatenate([owners[a:b] for a, b in zip(left, right, strict=True)]) if len(changed) else owners[:0]

    for i in np.lexsort((sizes, [int(s[0]) for s in sets])).tolist():
        new, gone = np.setdiff1d(sets[i], last, True), np.setdiff1d(last, sets[i], True)
        if len(new) + len(gone) < len(sets[i]):
            overlap += np.bincount(holders(new), minlength=len(sets)) - np.bincount(holders(gone), minlength=len(sets))
        else:
            overlap = np.bincount(holders(sets[i]), minlength=len(sets))
        last = sets[i]
        links = np.flatnonzero(100 * overlap >= percent * (sizes + sizes[i] - overlap))
        reached = np.unique(root[links])
        if len(reached) > 1:
            root[np.isin(root, reached)] = reached[0]
    return root


def _units(lists: DataFrame) -> DataFrame:
    """Which sets are compared with each other: those with the same unit."""
    lists = stored(lists, "set-lists")
    sets = lists.select("set").distinct()
    groups = stored(connected_components(sets, lists.select(F.col("set").alias("src"), F.col("shingle").alias("dst")), "set"), "list-groups")
    size = lists.select("set", "n").distinct().join(groups, "set").groupBy("component").agg(F.sum("n").alias("shingles"))
    groups = groups.join(size, "component").withColumn("small", F.col("shingles") <= GROUP_SHINGLES)
    together = groups.filter("small").select("set", F.col("component").alias("unit"))
    blocks = F.ceil(F.col("members") / BLOCK_SETS).cast("int")
    own = F.pmod(F.col("set"), blocks).cast("int")
    apart = lists.join(groups.filter("not small").select("set"), "set")
    dealt = apart.select("shingle", "set", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    return together.union(dealt.select("set", F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other"))))


def _links(lists: DataFrame, docs: DataFrame, summaries: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """Links that connect the same sets as all links do: src and dst."""
    units = stored(_units(lists), "compared-sets")
    asked = units.groupBy("set").agg(F.collect_list("unit").alias("units"))
    # One document stands for a set, whatever the number of its copies.
    holders = summaries.join(asked.select("set"), "set", "left_semi").groupBy("set").agg(F.min(F.struct("doc", "text_key")).alias("holder"))
    holders = stored(holders.join(asked, "set").select(F.col("holder.doc").alias("held"), F.col("holder.text_key").alias("held_text"), "units"), "compared-documents")

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(0), width))
            yield pa.record_batch({"units": batch.column(1), "set": _signed([_signature(x) for x in found]), "shingles": pa.array([x.tobytes() for x in found], pa.binary())})

    likely, _ = split_by_key(docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")), "doc", holders)
    same = (F.xxhash64("text") == F.col("held_text")) & F.col("doc").eqNullSafe(F.col("held"))
    full = likely.join(holders, same).select("text", "units").mapInArrow(unfold, "units array<bigint>, set bigint, shingles binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, members = None, {}

        def links() -> pa.RecordBatch:
            names = list(members)
            root = linked_members(list(members.values()), percent) if len(names) > 1 else []
            pairs = [(names[i], names[r]) for i, r in enumerate(root) if i != r]
            return pa.record_batch({"src": pa.array([p[0] for p in pairs], pa.int64()), "dst": pa.array([p[1] for p in pairs], pa.int64())})

        for batch in batches:
            for key, name, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != unit:
                    if len(members) > 1:
                        yield links()
                    unit, members = key, {}
                members[name] = np.frombuffer(content, np.uint64)
        yield links()

    together = full.select(F.explode("units").alias("unit"), "set", "shingles").repartition("unit").sortWithinPartitions("unit")
    return together.mapInArrow(compare, "src bigint, dst bigint")


def _grouped(docs: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """Per document: doc, text_key, n, and component, which is equal for linked documents."""
    share_code(docs.sparkSession)
    summaries = stored(_summaries(docs, doc_id, text, width, percent), "shingle-sets")
    links = stored(_links(_lists(summaries, percent), docs, summaries, doc_id, text, width, percent).distinct(), "similar-sets")
    nodes = links.select(F.col("src").alias("set")).union(links.select("dst")).distinct()
    groups = connected_components(nodes, links, "set")
    return summaries.drop("first").join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest linked id).

    Words are what white space separates, with A-Z read as a-z. A text of fewer
    words than ``width`` is one shingle; a null or empty text has none and links
    with nothing. A repeated row links with its copy. Rows without an id take
    part like others and get the smallest id of their group, or null. Other
    columns are ignored, whatever their names.
    """
    rows = _grouped(docs, doc_id, text, width, percent)
    lowest = rows.filter("n > 0").groupBy("component").agg(F.min("doc").alias("lowest"))
    return rows.join(lowest, "component", "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("doc")).alias("component_id")
    )


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-copies: of each group, the one with the smallest id stays.

    Documents without words all stay. Of repeated rows one stays. Rows without an
    id go if their group has a row with one.
    """
    rows = _grouped(docs, doc_id, text, width, percent)
    same = rows.groupBy("doc", "text_key", "component", "n").agg(F.count("*").alias("copies"))
    chosen = F.struct(F.col("doc").isNull().alias("nameless"), "doc", "text_key")
    best = same.groupBy("component").agg(F.min(chosen).alias("best"))
    stays = (F.col("n") == 0) | (F.col("best.doc").eqNullSafe(F.col("doc")) & (F.col("best.text_key") == F.col("text_key")))
    judged = same.join(best, "component").withColumn("stays", stays).filter("not stays or copies > 1").select("text_key", "doc", "stays")
    key, own, other_key, other = (free_name(docs, name) for name in ("text_key", "doc_key", "judged_text", "judged_doc"))
    judged = stored(judged.withColumnsRenamed({"text_key": other_key, "doc": other}), "judged-documents")
    # Most texts have no copy and needn't be shuffled.
    suspects, kept = split_by_key(docs.withColumns({key: F.xxhash64(text), own: F.col(doc_id).cast("long")}), key, judged)
    same_row = (F.col(key) == F.col(other_key)) & F.col(own).eqNullSafe(F.col(other))
    single = suspects.join(judged, same_row, "left_anti")
    repeated = suspects.join(judged.filter("stays"), same_row, "left_semi").dropDuplicates([key, own])
    return kept.unionByName(single).unionByName(repeated).select(*docs.columns)


def run_similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 percent or more."""
    return similar_groups(spark.read.parquet(table_path(tables_dir, "documents")), width=4, percent=85)
