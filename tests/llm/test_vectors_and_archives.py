"""Exact search against all scores, and archives against what went in.  All
vectors and pages are made up for the tests."""

from __future__ import annotations

import io

import numpy as np
import pytest

from quakelake.llm import vector_search, warc


def test_nearest_matches_all_scores(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-300, 300, (700, 8))
    vectors[5] = vectors[6] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [1, 2]), (950, []), (951, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    queries = table.where("vec_id % 50 = 5 or vec_id = 900")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.nearest(queries, table, 4).collect()}
    want = {}
    for q in range(5, 700, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:4]
        want |= {(q, n + 1): (i, scores[i]) for n, i in enumerate(best)}
    assert got == want
    assert vector_search.nearest(queries, table.limit(0), 4).count() == 0


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a.example/ü x", "same"), (1, None, "same"), (2, "http://b.example/", None), (4, "http://c.example/", "é" * 200_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    archives = spark.createDataFrame(warc.write_archives(table, f"{scratch}/archives").collect())
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None)
    }
    assert got[4].payload.decode() == pages[3][2] and got[2].payload == b"" and got[3].payload is None
    assert {k: r.payload_bytes for k, r in got.items()} == {1: 4, 2: 0, 3: 4, 4: 400_000}


def test_damaged_archives_are_errors():
    record = warc.page_record(1, "http://a.example/", b"payload", None, "2026-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(record * 3)))) == 3
    with pytest.raises(ValueError, match="inside a record"):
        list(warc.read_records(io.BytesIO(record * 2 + record[:-20])))


def test_archives_of_other_tools_are_read(spark, scratch):
    """Records with ids of another form, other header case, no digests, and of other types."""
    import gzip

    def record(kind: str, block: bytes, *more: str) -> bytes:
        head = ["WARC/1.0", f"warc-type: {kind}", f"Content-length:{len(block)}", *more, "", ""]
        return gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n")

    response = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hello</p>"
    parts = [
        record("warcinfo", b"software: another"),
        record("response", response, "WARC-Record-ID: <urn:uuid:1>", "WARC-Target-URI: http://a.example/"),
        record("revisit", b"", "WARC-Refers-To: <urn:uuid:1>"),
    ]
    with open(f"{scratch}/other.warc.gz", "wb") as file:
        file.write(b"".join(parts))
    rows = warc.read_archives(spark.createDataFrame([(f"{scratch}/other.warc.gz",)], "path string")).collect()
    assert [(r.page_id, r.record_type, r.payload, r.payload_bytes, r.record_id) for r in rows] == [
        (None, "response", bytearray(b"<p>hello</p>"), 12, "<urn:uuid:1>"),
        (None, "revisit", None, None, None),
    ]
