"""WARC archives of web pages, and one index over all of their captures.

Pages are written as WARC 1.1 records by Spark's text writer, so archives can go
to any file system that Spark reaches. A page whose payload an earlier page has
already becomes a revisit record without the payload.

Reading an archive back yields its captures as a run, sorted by URL key, time
and page. The runs are dealt out by ranges of that order, and each task merges
its parts of all runs with a loser tree. The tasks' results, one after the
other, are the capture histories of all URLs in order.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.cluster import new_folder, stored
from marquee.session import share_code
from marquee.sources.tables import table_path

#: Shorter payloads are stored with every page.
LEAST_REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 5000
NO_DATE = "1970-01-01T00:00:00Z"
CAPTURE = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string, url_key string, captured_at string"
ORDER = ("url_key", "captured_at", "page_id")


def url_key(url: str) -> str:
    """The URL with its host reversed and without scheme and fragment, so that sites sort together."""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url
    key = ",".join(reversed(host.split("."))) + (f":{port}" if port else "")
    return f"{key}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def _record(payload: Column) -> Column:
    """A WARC record but for its last line feed, which the text writer adds."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _header("Content-Length", F.octet_length(payload)), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(payload))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("WARC-Date", F.col("captured_at")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
        F.lit("\r\n\r"),
    )


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", captured_at: str | None = None) -> None:
    """Write one record per page to gzipped archives in a new folder.

    A null html is an empty payload. Of pages with equal payloads, those with the
    smallest id are responses and the others refer to them. Pages without an id
    refer to the smallest id, or are responses if no page with the payload has one.
    """
    date = F.date_format(F.col(captured_at), "yyyy-MM-dd'T'HH:mm:ss'Z'") if captured_at else F.lit(NO_DATE)
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"), F.coalesce(date, F.lit(NO_DATE)).alias("captured_at"), F.sha2(payload, 256).alias("digest")
    )
    long = F.octet_length("payload") >= LEAST_REVISIT_BYTES
    repeated = rows.filter(long).groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).filter("n > 1")
    repeated = stored(repeated.drop("n"), "repeated-payloads")
    joined = rows.join(repeated, "digest", "left")
    refers = F.when(long & ~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_page"))
    records = joined.withColumn("refers_to", refers).select(_record(F.col("payload")).alias("value"))
    writer = records.write.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
    writer.option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name: value for name, colon, value in pairs if colon}


def _page(urn: str | None) -> int | None:
    return int(urn[len("<urn:page:") : -1]) if urn else None


def read_records(content: bytes) -> Iterator[dict[str, object]]:
    """The captures in an archive's bytes; digests are taken anew from stored payloads."""
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        fields = _fields(content[at:body])
        end = body + int(fields["Content-Length"])
        payload = content.index(b"\r\n\r\n", body, end) + 4
        kind = fields["WARC-Type"]
        stored_digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        url = fields.get("WARC-Target-URI")
        yield {
            "page_id": _page(fields.get("WARC-Record-ID")),
            "payload_bytes": end - payload if kind == "response" else int(_fields(content[body:payload])["Content-Length"]),
            "payload_digest": hashlib.sha256(memoryview(content)[payload:end]).hexdigest() if kind == "response" else stored_digest,
            "record_type": kind,
            "refers_to": _page(fields.get("WARC-Refers-To")),
            "url": url,
            "url_key": url_key(url or ""),
            "captured_at": fields["WARC-Date"],
        }
        at = end + 4


def _order(capture: dict) -> tuple:
    page = capture["page_id"]
    return capture["url_key"], capture["captured_at"], page is not None, page or 0


def merge_runs(runs: Iterable[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: each capture costs one comparison per level.

    The leaves are the runs' next captures. Every inner node keeps the run that
    lost there; the winner over all is kept apart. After the winner's run moves
    on, only the nodes above it are compared again.
    """
    sources = [iter(run) for run in runs]
    size = len(sources)
    heads = [next(source, None) for source in sources]
    keys = [(head is None, _order(head) if head else ()) for head in heads]
    losers = [-1] * max(size, 1)

    def climb(run: int) -> int:
        node = (run + size) // 2
        while node > 0:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if keys[losers[node]] < keys[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(size):
        winner = max(winner, climb(run))
    while size and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = head = next(sources[winner], None)
        keys[winner] = (head is None, _order(head) if head else ())
        winner = climb(winner)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in a folder's archives, in the order of URL key, time and page."""
    share_code(spark)
    schema = "archive string, " + CAPTURE

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                run = sorted(read_records(gzip.decompress(content.as_py())), key=_order)
                yield pa.RecordBatch.from_pylist([{"archive": name} | capture for capture in run], schema=arrow_schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[dict]] = {}
        for batch in batches:
            for capture in batch.to_pylist():
                runs.setdefault(capture["archive"], []).append(capture)
        merged = merge_runs(sorted(run, key=_order) for run in runs.values())
        while part := [capture for _, capture in zip(range(10_000), merged, strict=False)]:
            yield pa.RecordBatch.from_pylist(part, schema=arrow_schema)

    text, number = pa.string(), pa.int64()
    kinds = (text, number, number, text, text, number, text, text, text)
    arrow_schema = pa.schema([pa.field(column.split()[0], kind) for column, kind in zip(schema.split(", "), kinds, strict=True)])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    runs = stored(files.mapInArrow(read, schema), "capture-runs")
    return runs.repartitionByRange(*ORDER).mapInArrow(merge, schema).drop("archive")


def archive_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", captured_at: str | None = None) -> DataFrame:
    """Write pages to new archives in the shared folder and return the captures read back."""
    folder = new_folder(pages.sparkSession, "archives")
    write_archives(pages, folder, page_id, url, html, captured_at)
    return read_archives(pages.sparkSession, folder)


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back as capture histories."""
    return archive_pages(spark.read.parquet(table_path(tables_dir, "pages")))
