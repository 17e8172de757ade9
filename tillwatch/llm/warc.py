"""Web archives (WARC) written and read with Spark's own file sources.

Long records are stored in segments that may lie in different files.
Reading puts them together again: segments are grouped by the record they
continue, ordered by number and checked against the total length, and the
HTTP body is freed of its chunked transfer framing.  Payloads that occur
more than once are stored once; the other captures refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.small_side import small_side
from tillwatch.session import materialize, run_folder

#: Longest block of one record; the rest follows in continuation records.
SEGMENT_BYTES = 64 * 1024
#: With SEGMENT_BYTES this bounds a file to 64 MB, so that one task can hold it.
RECORDS_PER_FILE = 1024
CHUNK_BYTES = 16 * 1024
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def dechunked(body: bytes) -> bytes | None:
    """The payload of a body in chunked transfer framing; None if the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            size = -1
        if size <= 0:
            return b"".join(parts) if size == 0 else None
        part = body[line + 2:line + 2 + size]
        if len(part) < size:
            return None
        parts.append(part)
        at = line + 2 + size + 2


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP response, decoded; None if it is broken."""
    head, _, body = block.partition(b"\r\n\r\n")
    coded = any(h.lower().replace(b" ", b"") == b"transfer-encoding:chunked" for h in head.split(b"\r\n"))
    return dechunked(body) if coded else body


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in {**fields, "Content-Length": len(block)}.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + b"\r\n\r\n" + block


def page_records(name: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> Iterator[bytes]:
    """The archive records of one capture: a revisit, or a response and its continuations."""
    fields: dict[str, object] = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        yield _record({**fields, "WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}, _HTTP_HEAD + b"\r\n")
        return
    block = _HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    pieces = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    if len(pieces) > 1:
        fields["WARC-Segment-Number"] = 1
    yield _record(fields, pieces[0])
    for number, piece in enumerate(pieces[1:], 2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{number}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(pieces) else None,
        }, piece)


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one capture per row of ``pages`` to WARC files under ``path``.

    A null html is an empty payload.  Of equal payloads of at least
    ``least_revisit_bytes``, a row with the largest id is stored in full
    and every other row refers to it, be it a repetition of that very row.
    Records are named ``urn:capture:<id>:...``.  An empty table gives an
    archive without records.  Other columns are ignored.
    """
    rows = pages.select(
        pages[id_col].alias("id"), pages[url_col].alias("url"),
        F.coalesce(pages[html_col].cast("binary"), F.lit(b"")).alias("payload"),
    )
    rows = rows.withColumns({"sha": F.sha1("payload"), "place": F.xxhash64("url")})
    key = ["id", "place", "sha"]
    counts = rows.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    counts = counts.select(*[F.col(c).alias(f"same_{c}") for c in key], "n")
    same = [F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in key]
    known = rows.join(small_side(materialize(counts), 200_000), same, "left")
    # Rows that repeat all of it are told apart by a running number.
    again = known.where("n is not null").groupBy(*key, "n").agg(F.first("url").alias("url"), F.first("payload").alias("payload"))
    numbered = again.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)))
    columns = ["id", "place", "sha", "url", "payload", "copy"]
    rows = known.where("n is null").withColumn("copy", F.lit(0)).select(columns).unionByName(numbered.select(columns))
    repeated = (
        rows.where(F.length("payload") >= least_revisit_bytes)
        .groupBy("sha").agg(F.max(F.struct("id", "place")).alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    )

    def name(id_: Column, place: Column, copy: Column) -> Column:
        return F.concat_ws(":", F.lit("urn:capture"), F.coalesce(id_.cast("string"), F.lit("")), "sha", place, copy)

    first = F.struct("id", "place").eqNullSafe(F.col("stored")) & (F.col("copy") == 0)
    captures = rows.join(small_side(materialize(repeated), 200_000), "sha", "left").select(
        name(F.col("id"), F.col("place"), F.col("copy")).alias("name"), "url", "payload",
        F.when(F.col("stored").isNotNull() & ~first, name(F.col("stored.id"), F.col("stored.place"), F.lit(0))).alias("refers_to"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64).to_pylist()
                records = [
                    x for r in part for x in page_records(r["name"], r["url"], r["payload"], r["refers_to"], date)
                ]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])

    # A record ends with two line breaks, which is what the text writer puts after each row.
    captures.mapInArrow(run, "value binary").select(F.col("value").cast("string")).write.option(
        "lineSep", "\r\n\r\n"
    ).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a plain or gzipped archive file.

    Records are unpacked one at a time.  A file that breaks off or is
    damaged gives the records before the damage.
    """
    file = io.BytesIO(content)
    file = io.BufferedReader(gzip.GzipFile(fileobj=file)) if content[:2] == b"\x1f\x8b" else file
    try:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while line := file.readline().strip():
                key, _, value = line.decode(errors="replace").partition(":")
                fields[key.strip().lower()] = value.strip()
            yield fields, file.read(int(fields.get("content-length", 0)))
    except (EOFError, OSError, zlib.error):
        return


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Captures in the WARC files under ``path``, whole again.

    Columns: ``record_id``, ``record_type`` (response or revisit),
    ``target_uri``, ``refers_to``, ``payload`` and its ``digest``.  The
    payload is null for revisits, and for responses that lack a segment,
    miss their total length, or whose framing or digest is broken.
    """
    record = "record_id string, record_type string, target_uri string, refers_to string, stated string"

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["origin", "number", "total", "record_id", "record_type", "target_uri", "refers_to", "stated", "block"]
        keys = ["warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to", "warc-payload-digest"]
        kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.binary()]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in parse_records(content.as_py()):
                    if fields.get("warc-type") not in ("response", "revisit", "continuation"):
                        continue
                    number = fields.get("warc-segment-number")
                    total = fields.get("warc-segment-total-length")
                    origin = fields.get("warc-segment-origin-id") or fields.get("warc-record-id")
                    values = [v.strip("<>") if (v := fields.get(k)) is not None else None for k in keys]
                    rows.append((origin, number and int(number), total and int(total), *values, block))
                    if len(rows) >= 256:
                        yield packed(rows)
                        rows = []
                yield packed(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    found = files.mapInArrow(split, f"origin string, number long, total long, {record}, block binary")
    head = [c.split()[0] for c in record.split(", ")]
    whole = found.where("number is null").select(*head, F.array("block").alias("blocks"), F.lit(True).alias("complete"))
    parts = found.where("number is not null").groupBy("origin").agg(
        *[F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in head],
        F.array_sort(F.collect_set(F.struct("number", "block"))).alias("parts"),
        F.max("total").alias("total"), F.max("number").alias("last"),
    )
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.length(p["block"]))
    joined = parts.where("record_id is not null").select(
        *head, F.col("parts.block").alias("blocks"),
        F.coalesce((F.size("parts") == F.col("last")) & (length == F.col("total")), F.lit(False)).alias("complete"),
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, digests = [], []
            rows = zip(*(batch.column(c) for c in ("record_type", "stated", "blocks", "complete")), strict=True)
            for kind, stated, blocks, complete in rows:
                payload = digest = None
                if kind.as_py() == "response" and complete.as_py():
                    payload = http_payload(b"".join(blocks.as_py()))
                    digest = payload_digest(payload) if payload is not None else None
                    if stated.as_py() not in (None, f"sha1:{digest}"):
                        payload = None
                payloads.append(payload)
                digests.append(digest if payload is not None else None)
            kept = [batch.column(c) for c in head[:4]]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(payloads, pa.binary()), pa.array(digests, pa.string())], [*head[:4], "payload", "digest"]
            )

    schema = "record_id string, record_type string, target_uri string, refers_to string, payload binary, digest string"
    return whole.unionByName(joined).mapInArrow(decode, schema)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``pages`` after a round trip through web archives: payload size and digest, response or revisit."""
    path = run_folder(spark, "warc")
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    captures = read_archive(spark, path).select(
        "record_id", "record_type", "refers_to", F.length("payload").cast("long").alias("payload_bytes"), "digest"
    )
    page = lambda c: F.regexp_extract(c, r"^urn:capture:([^:]*):", 1).try_cast("long")
    captures = materialize(captures)
    stored = captures.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("bytes"), F.col("digest").alias("sha")
    )
    revisits = captures.where("record_type = 'revisit'").join(stored, "refers_to", "left").select(
        page("record_id").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("sha").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )
    responses = captures.where("record_type = 'response'").select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        "record_type", F.lit(None).cast("long").alias("refers_to"),
    )
    return responses.unionByName(revisits)
