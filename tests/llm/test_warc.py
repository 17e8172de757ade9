import gzip
import tracemalloc
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillwatch.llm.warc import (
    SEGMENT_BYTES, archived_pages, chunked, dechunked, page_records, parse_records, payload_digest, read_archive, write_archive,
)

SCHEMA = "page_id long, url string, html string, payload int, sha string"


def pages(table):
    texts = ["<p>a</p>", None, "", "<p>a</p>", "é\r\n\r\nWARC/1.1\r\n\r\n", "x" * SEGMENT_BYTES, "yé" * 200_000, "x" * SEGMENT_BYTES]
    urls = ["http://a/b c", None, "", "http://é.org/\r\nWARC-Type: x", *["http://a/"] * 4]
    return [(i, u, t, 1, "clash") for i, (u, t) in enumerate(zip(urls, texts, strict=True))]


@given(st.binary(max_size=40_000))
def test_chunked_framing_round_trip(payload):
    assert dechunked(chunked(payload)) == payload
    assert dechunked(chunked(payload)[:-3 - len(payload) // 2 - 2]) is None


def test_round_trip(spark, table, tmp_path):
    rows = pages(table)
    table(rows, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    got = {r["page_id"]: tuple(r)[1:] for r in archived_pages(spark, str(tmp_path)).collect()}
    groups = defaultdict(list)
    for i, _, html, *_ in rows:
        groups[(html or "").encode()].append(i)
    want = {}
    for payload, ids in groups.items():
        for i in ids:
            refers = max(ids) if i != max(ids) else None
            kind = "response" if refers is None else "revisit"
            want[i] = (len(payload), payload_digest(payload), kind, refers)
    assert got == want


@pytest.mark.parametrize("text", ["short", "x" * 3 * SEGMENT_BYTES])
def test_repeated_rows_give_a_row_each(spark, table, tmp_path, text):
    rows = [(1, "http://a/", text, 1, "clash"), (7, "http://a/", text, 1, "clash"), (7, "http://a/", text, 1, "clash"),
            (7, "http://b/", text, 1, "clash"), (None, None, None, None, None), (None, None, None, None, None)]
    table(rows, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    got = sorted((tuple(r) for r in archived_pages(spark, str(tmp_path)).collect()), key=repr)
    size, digest, empty = len(text), payload_digest(text.encode()), payload_digest(b"")
    want = [(1, size, digest, "revisit", 7)] + [(7, size, digest, "revisit", 7)] * 2 + [(7, size, digest, "response", None)]
    want += [(None, 0, empty, "revisit", None), (None, 0, empty, "response", None)]
    assert got == sorted(want, key=repr)


def test_archive_larger_than_memory_is_read_record_by_record():
    record = next(page_records("urn:x:1", "http://a/", b"z" * 60_000, None, "2020-01-01T00:00:00Z")) + b"\r\n\r\n"
    packed = gzip.compress(record * 500) * 20  # 600 MB unpacked.
    tracemalloc.start()
    assert sum(1 for _ in parse_records(packed)) == 10_000
    assert tracemalloc.get_traced_memory()[1] < 20_000_000
    tracemalloc.stop()
    assert len(list(parse_records(packed[:len(packed) // 2]))) > 4000


def test_small_payloads_are_not_referred_to(spark, table, tmp_path):
    write_archive(table(pages(table), SCHEMA), str(tmp_path / "w"), least_revisit_bytes=100)
    got = read_archive(spark, str(tmp_path / "w")).collect()
    assert sum(r["record_type"] == "revisit" for r in got) == 1
    assert sorted(len(r["payload"]) for r in got if r["payload"] is not None)[-1] == 600_000


def test_damaged_and_foreign_archives(spark, tmp_path):
    long = list(page_records("urn:x:1", "http://a/", b"z" * 3 * SEGMENT_BYTES, None, "2020-01-01T00:00:00Z"))
    assert len(long) == 4
    other = list(page_records("urn:x:2", "http://a/", b"fine", None, "2020-01-01T00:00:00Z"))
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\nabc"
    # One member per record, as crawlers write; segment 3 of the first capture is lost.
    members = [gzip.compress(r + b"\r\n\r\n") for r in (info, long[3], other[0], long[0], long[1])]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    got = {r["record_id"]: r["payload"] for r in read_archive(spark, str(tmp_path)).collect()}
    assert got == {"urn:x:1": None, "urn:x:2": b"fine"}
    assert [f["warc-type"] for f, _ in parse_records(info + b"\r\n\r\n" + other[0])] == ["warcinfo", "response"]


def test_empty_table(spark, table, tmp_path):
    table([], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).collect() == []
