"""Whitening, the trie of conversation prefixes and web archives against plain-Python versions.

All vectors, chat turns and pages are made up for these tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cifload.llm import prefix_trie, warc, whitening
from cifload.llm.radix_tree import RadixTree


def test_whitened_components_equal_an_eigendecomposition(spark):
    made = np.random.default_rng(1)
    table = made.integers(-900, 900, (500, 6)) * [1, 1, 3, 100, 2, 7] + 5_000_000
    table[:, 5] = table[:, 4] * 2 - table[:, 0]  # one direction without variance
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(900, None), (901, [1, None, 3, 4, 5, 6]), (902, [1, 2]), (903, []), (5, table[5].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5)
    fitted = whitening.fit(vectors, components=32)
    got = sorted(whitening.whiten(vectors, fitted).collect())
    assert [r.vec_id for r in got] == sorted([*range(500), 5]) and fitted.n == 501
    used = table[[r.vec_id for r in got]]
    assert [r.deviation for r in got] == ((501 * used - used.sum(0)) ** 2).sum(1).tolist()
    centred = used - used.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / 501)
    want = centred @ directions[:, :0:-1] / np.sqrt(values[:0:-1])
    found = np.array([r.whitened for r in got])
    assert found.shape == (501, 5)
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-8)
    assert np.allclose(fitted.explained, values[:0:-1] / values.sum()) and fitted.identity_error < 1e-9
    assert np.allclose(found.T @ found / 501, np.eye(5), atol=1e-9)


def test_whitening_of_equal_or_no_vectors_has_no_component(spark):
    for rows in ([(1, [3, 4]), (2, [3, 4])], [(1, [3, 4])], [(1, None)], []):
        vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
        fitted = whitening.fit(vectors)
        assert fitted.explained == []
        assert all(r.whitened == [] and r.deviation == 0 for r in whitening.whiten(vectors, fitted).collect())


def test_fixed_point_leaves_out_unusable_vectors(spark):
    rows = [(1, [0.5, -0.26]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, [None, 1.0]), (5, None), (6, [])]
    made = spark.createDataFrame(rows, "id int, v array<float>").select("id", whitening.fixed_point(F.col("v"), 4, 10).alias("v"))
    assert {r.id: r.v for r in made.collect()} == {1: [12, 8], 2: None, 3: None, 4: None, 5: None, 6: None}


def test_radix_tree_keeps_keys_in_every_layout():
    made = random.Random(3)
    for width, letters in ((1, 256), (2, 3), (3, 20), (2, 60), (6, 2)):
        keys = {bytes(made.randrange(letters) for _ in range(made.randrange(width + 1))) for _ in range(600)}
        tree = RadixTree()
        for key in made.sample(sorted(keys), len(keys)):
            tree.insert(key, key)
        found, stack = [], [(tree.root, b"")]
        while stack:
            node, path = stack.pop()
            path += node.path
            if node.value is not None:
                assert node.value == path
                found.append(path)
            stack.extend(reversed([(child, path) for child in node.in_order()]))
        assert found == sorted(keys)


def plain_trie(conversations):
    """The nodes of a trie by brute force: (conv_id, depth) -> measures."""
    members = {}
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(name)
    nodes = {}
    for start, names in members.items():
        below = [p for p in members if p[:len(start)] == start]
        children = [p for p in below if len(p) == len(start) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p and q != p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(n) for n in sorted(names) if conversations[n] == start)
        nodes[min(names), len(start)] = (min(members[start[:-1]]) if start else None, len(names), len(children), len(leaves), saved,
                                         hashlib.sha256(ends.encode()).hexdigest())
    return nodes


@pytest.mark.parametrize("run_bytes", [1, 200, 1 << 20])
def test_trie_nodes_equal_brute_force(spark, run_bytes):
    made = random.Random(7)
    turns = [("user", "hi"), ("user", "é" * 30), ("assistant", ""), ("", "hi"), ("userh", "i")]
    conversations = {n: tuple(made.choice(turns[:2 + n % 4]) for _ in range(made.randrange(6))) for n in range(-3, 120)}
    conversations |= {n: (("system", "Be brief."),) * 3 for n in range(1000, 1400)}
    rows = [(n, i, r or None, t or None, "x") for n, c in conversations.items() for i, (r, t) in enumerate(c)] + [(None, 1, "user", "lost", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(6)
    names = spark.createDataFrame([(n,) for n in conversations], "conv_id long")
    got = prefix_trie.prefix_nodes(table, names, run_bytes=run_bytes).collect()
    assert len(got) == len({(r.conv_id, r.depth) for r in got})
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == plain_trie(conversations)


def test_trie_of_no_conversations_is_empty(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


PAGES = [(1, "http://a.example/", bytes(range(256)) * 40), (2, None, None), (3, "http://b.example/\r\nx", b"\r\n\r\nWARC/1.1\r\n" * 500),
         (4, "u", bytes(range(256)) * 40), (5, "u", b"<p>\xc3\xa9"), (6, "u", b""), (None, "u", b"<p>\xc3\xa9"), (7, "u", b"end\r\n")]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("segment, least", [(100, 0), (1 << 20, 6)])
def test_archives_give_every_payload_back(spark, tmp_path, segment, least):
    table = spark.createDataFrame(PAGES, "id long, url string, payload binary").withColumn("digest", F.lit("own")).repartition(3)
    path = str(tmp_path / "archives")
    warc.write_archives(table, path, segment=segment, chunk=77, revisit_from=least)
    got = warc.read_captures(spark, path).select(warc.capture_id(F.col("record_id")).alias("id"), warc.capture_id(F.col("refers_to")).alias("to"), "*").collect()
    want = {}
    for name, _, payload in PAGES:
        payload = payload or b""
        best = max((n for n, _, p in PAGES if (p or b"") == payload and n is not None), default=None)
        revisit = name != best and len(payload) >= least
        want[name] = ("revisit" if revisit else "response", best if revisit else None, len(payload), digest(payload), None if revisit else payload)
    assert {r.id: (r.record_type, r.to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload)) for r in got} == want
    assert len(got) == len(PAGES)
    types = {r.record_type for r in warc.read_records(spark, path).select("record_type").distinct().collect()}
    assert ("continuation" in types) == (segment == 100)


def record(kind, name, block, *headers):
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *headers, f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def archive(folder, *records):
    folder.mkdir()
    (folder / "a.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in records))
    return str(folder)


def test_archives_of_other_writers(spark, tmp_path):
    """One gzip member a record, segments out of order, an info record, chunk extensions."""
    parts = [b"HTTP/1.1 200 OK\r\ntransfer-encoding: chunked\r\n\r\n5", b";x=1\r\nabc", b"de\r\n0\r\n\r\n"]
    second = record("continuation", "c2", parts[1], "WARC-Segment-Origin-ID: <r1>", "WARC-Segment-Number: 2")
    third = record("continuation", "c3", parts[2], "WARC-Segment-Origin-ID: <r1>", "WARC-Segment-Number: 3", f"WARC-Segment-Total-Length: {sum(map(len, parts))}")
    first = record("response", "r1", parts[0], f"WARC-Payload-Digest: sha1:{digest(b'abcde')}", "WARC-Segment-Number: 1")
    plain = record("response", "r2", b"HTTP/1.1 200 OK\r\n\r\nplain\r\n")
    path = archive(tmp_path / "good", record("warcinfo", "i", b"software: none"), third, second, plain, first)
    assert {r.record_id: bytes(r.payload) for r in warc.read_captures(spark, path).collect()} == {"<r1>": b"abcde", "<r2>": b"plain\r\n"}
    for name, records in {"segment": [first, third], "end": [first, second],
                          "digest": [record("response", "r", b"HTTP/1.1 200 OK\r\n\r\nother", f"WARC-Payload-Digest: sha1:{digest(b'abcde')}")],
                          "cut": [plain[:-12]]}.items():
        with pytest.raises(Exception):
            warc.read_captures(spark, archive(tmp_path / name, *records)).collect()


def test_archive_of_no_captures(spark, tmp_path):
    path = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], "id long, url string, payload string"), path)
    assert warc.read_captures(spark, path).count() == 0
