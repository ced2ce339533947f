"""Web captures in WARC archives, and one globally ordered index over all of them.

Every record is a gzip member of its own, and so is the blank line between
records. That makes the archives ordinary ``.warc.gz`` streams that Spark can
split at the separators, so reading is parallel whatever the size of a file.
Records with a payload that another capture holds are written as revisits.

The index is built as an external merge sort: each archive's captures form a
run, sorted where it lies; runs are dealt out by ranges of URL key and time
that hold a bounded number of captures, and within a range a loser tree merges
them.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from itertools import count
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from nacelle.llm.work import python_ready, written
from nacelle.session import new_work_dir

URN = "urn:capture:"


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


# The two line ends that close each record, compressed; no other member has these bytes.
SEPARATOR = _member(b"\r\n\r\n")


def url_key(url: str | None) -> str:
    """A sort key that brings a site's pages together: reversed host, then path and query, in lower case."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return (url or "").strip().lower()
    host = host.removeprefix("www.")
    port = f":{port}" if port and (parts.scheme, port) not in (("http", 80), ("https", 443)) else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<{URN}{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record without its closing line ends. A revisit has the response's HTTP header and no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = re.sub(r"[\x00-\x20]+", "%20", url or "")
    head = [f"WARC/1.1\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_urn(page_id)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: {_urn(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block


def parse(data: bytes) -> dict:
    """The fields of one record; raises ``ValueError`` if its lengths or its payload's digest don't agree."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if len(block) != int(fields["Content-Length"]) or response and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    ids = {name: fields.get(name, "")[1 + len(URN):-1] for name in ("WARC-Record-ID", "WARC-Refers-To")}
    number = lambda name: int(ids[name]) if ids[name] else None
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "date": fields["WARC-Date"], "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To")}


def write_archives(pages: DataFrame, date_col: str, min_revisit_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> str:
    """Write a record for every page and return the archives' folder, under the shared checkpoint folder.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest id is the response and the others revisit it. A null
    payload is empty, a null URL too, and a null date is the start of 1970.
    Ids are whole numbers. A page without one is never the response of a page
    that has one; pages that repeat the response's id are responses as well.
    """
    python_ready()

    @F.arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([payload_digest((x.as_py() or "").encode()) for x in texts])

    date = F.date_format(F.coalesce(F.col(date_col).cast("timestamp"), F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), date.alias("date"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"), digests(F.col(html_col)).alias("digest"))
    long_enough = F.octet_length("html") >= min_revisit_bytes
    repeated = (rows.filter(long_enough).groupBy("digest").agg(F.max("id").alias("response"), F.count(F.lit(1)).alias("n"))
                .filter("n > 1").drop("n"))
    planned = rows.join(repeated, "digest", "left")

    @F.arrow_udf("binary")
    def members(ids: pa.Array, urls: pa.Array, dates: pa.Array, htmls: pa.Array, sums: pa.Array, responses: pa.Array) -> pa.Array:
        out = []
        for page, url, at, html, digest, response in zip(*(x.to_pylist() for x in (ids, urls, dates, htmls, sums, responses))):
            out.append(_member(record(page, url, at, html.encode(), digest, None if response in (None, page) else response)))
        return pa.array(out, pa.binary())

    response = F.when(long_enough, F.col("response"))
    path = new_work_dir(pages.sparkSession, "warc")
    # The text writer puts a string's bytes down as they are, then the separator.
    (planned.select(members("id", "url", "date", "html", "digest", response).cast("string").alias("value"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", SEPARATOR.decode("latin-1")).text(path))
    return path


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in a folder, with the archive it lies in."""
    python_ready()

    @F.arrow_udf("struct<page_id:bigint,url:string,date:string,payload_bytes:bigint,payload_digest:string,record_type:string,"
                 "refers_to:bigint,url_key:string>")
    def parsed(members: pa.Array) -> pa.Array:
        found = [parse(zlib.decompress(x.as_py(), 31)) for x in members]
        kinds = [("page_id", pa.int64()), ("url", pa.string()), ("date", pa.string()), ("payload_bytes", pa.int64()),
                 ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url_key", pa.string())]
        return pa.array([x | {"url_key": url_key(x["url"])} for x in found], pa.struct(kinds))

    lines = spark.read.option("encoding", "ISO-8859-1").option("lineSep", SEPARATOR.decode("latin-1")).text(path)
    return (lines.select(parsed(F.col("value").cast("binary")).alias("r"), F.col("_metadata.file_name").alias("archive"))
            .select("r.*", "archive"))


def merge_runs(runs: list[list]) -> list:
    """Merge sorted runs with a loser tree: each step replays one path of matches, about log2 of the runs."""
    k = len(runs)
    heads, places = [iter(run) for run in runs], range(k)
    # A match is won by the smaller (exhausted, entry, run); the tree keeps each match's loser.
    current = [(False, next(h), r) if runs[r] else (True, None, r) for r, h in zip(places, heads)]
    beats = lambda a, b: b[0] or not a[0] and (a[1], a[2]) < (b[1], b[2])
    losers: list = [None] * max(1, k)
    winners = [None] * k + current
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best, merged = winners[1] if k > 1 else (current or [(True,)])[0], []
    while not best[0]:
        merged.append(best[1])
        run = best[2]
        entry = next(heads[run], None)
        best, node = (entry is None, entry, run), (run + k) >> 1
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node >>= 1
    return merged


def capture_index(captures: DataFrame, range_captures: int = 20_000) -> DataFrame:
    """All captures ordered by URL key, time and page id: the input with ``range_no`` and ``place``.

    Each partition's captures are written as one sorted run. The runs are then
    dealt out by ranges of the whole key, so that even one page's history can
    be shared between tasks, and merged range by range. There are as many
    ranges as it takes for each to hold about ``range_captures``, which bounds
    a task's memory. Ordering by ``range_no`` and ``place`` gives the whole
    order; captures without a page id come first among those of equal key and
    time.
    """
    python_ready()
    key = ["url_key", "date", "page_id"]
    runs = written(captures.withColumn("run", F.spark_partition_id()).sortWithinPartitions(*key), "capture-runs")
    names, kinds = runs.columns, [to_arrow_type(f.dataType) for f in runs.schema.fields]
    at, run_at = [names.index(c) for c in key], names.index("run")

    def merge(batches):
        by_run: dict[int, list] = {}
        arrival = count()  # settles ties, so that rows themselves are never compared
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                key_of = tuple((row[k] is not None, row[k]) for k in at)
                by_run.setdefault(row[run_at], []).append((key_of, next(arrival), row))
        for run in by_run.values():
            run.sort(key=lambda entry: entry[0])  # takes linear time, as the run arrives sorted
        merged = [row for _, _, row in merge_runs(list(by_run.values()))]
        for start in range(0, len(merged), 10_000):
            part = merged[start:start + 10_000]
            columns = [pa.array(c, t) for c, t in zip(zip(*part), kinds)]
            yield pa.record_batch([*columns, pa.array([TaskContext.get().partitionId()] * len(part), pa.int32()),
                                   pa.array(range(start, start + len(part)), pa.int64())], [*names, "range_no", "place"])

    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in runs.schema.fields)
    n_ranges = -(-runs.count() // range_captures) or 1
    return runs.repartitionByRange(n_ranges, *key).mapInArrow(merge, f"{ddl}, range_no int, place bigint").drop("run")
