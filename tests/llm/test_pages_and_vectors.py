"""WARC archives by round trip, vector search by brute force."""

from __future__ import annotations

import glob
import gzip
import subprocess

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorframe.llm import vector_search, warc


def test_archives_return_every_page(spark, tmp_path):
    rows = [(1, "http://a/é", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u", None), (4, "u", ""),
            (5, "u\r\nX: y", "é" * 100_000), (None, "u", "<p>same</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path)
    found = {row.page_id: row for row in warc.read_archives(spark, path).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), warc.digest_of(payload))
    assert {k: (row.record_type, row.refers_to) for k, row in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None),
        None: ("response", None)}
    archives = sorted(glob.glob(f"{path}/part-*"))
    assert sum(gzip.open(f).read().count(b"WARC/1.1\r\n") for f in archives) == len(rows)
    unpacked = [subprocess.run(["gzip", "-dc"], stdin=open(f, "rb"), capture_output=True) for f in archives]
    assert not any(run.stderr for run in unpacked)
    assert sum(run.stdout.count(b"WARC/1.1\r\n") for run in unpacked) == len(rows)


def test_archives_are_cut_to_size_and_copies_keep_their_own_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 3000)
    rows = [(k, "u", f"<p>{k % 7}</p>") for k in range(100)] + [(3, "u", "<p>other</p>")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = warc.read_archives(spark, path).collect()
    assert len(glob.glob(f"{path}/part-*")) > 5 and len(found) == len(rows)
    assert {(r.page_id, r.refers_to) for r in found if r.record_type == "revisit"} == {
        (k, 98 + k % 7 - 7 * (k % 7 > 1)) for k in range(93)}


def test_records_of_other_writers_are_read():
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello"  # a made-up response
    head = ("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:92283950-ef2f-4d72-b224-f54c6ec90bb0>\r\n"
            f"WARC-Payload-Digest: sha1:{warc.digest_of(b'hello')}\r\n"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(http)}\r\n\r\n").encode()
    found = warc.parse_record(head + http + b"\r\n\r\n")
    assert found["content"] == b"hello" and warc._page_id(found["headers"]["warc-record-id"]) is None


def test_damaged_records_are_errors():
    member = next(warc.members(warc.record(1, "u", b"text")))
    assert warc.parse_record(member)["content"] == b"text"
    with pytest.raises(ValueError, match="digest"):
        warc.parse_record(member.replace(b"text", b"tent"))  # deliberately corrupted for the test
    with pytest.raises(ValueError, match="within a record"):
        list(warc.members(warc.record(1, "u", b"text")[:-9]))


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [*rng.normal(size=(600, 8)).round(2).tolist(), None, [0.0] * 8, [float("nan")] * 8, [1.0]]
    vectors[7] = vectors[3]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).collect()
    usable = np.array(vectors[:600])
    hits = 0
    for query in range(0, 600, 20):
        distances = np.sqrt(((usable - usable[query]) ** 2).sum(axis=1))
        distances[query] = np.inf
        expected = np.lexsort((np.arange(600), distances))[:5]
        own = sorted((row.rank, row.vec_id, row.score) for row in found if row.query_id == query)
        assert [rank for rank, _, _ in own] == [1, 2, 3, 4, 5]
        assert all(abs(score - distances[vec_id]) < 1e-12 for _, vec_id, score in own)
        hits += len({vec_id for _, vec_id, _ in own} & set(expected.tolist()))
    assert hits >= 0.9 * 150
    assert vector_search.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_queries_among_outliers_get_all_their_neighbours(spark):
    rng = np.random.default_rng(4)
    crowd, far = rng.normal(size=(3000, 8)), rng.normal(size=(60, 8)) * 300
    rows = [(k, v) for k, v in enumerate([*far.tolist(), *crowd.tolist()])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, F.col("vec_id") < 60).groupBy("query_id").count().collect()
    assert [row["count"] for row in found] == [10] * 60
