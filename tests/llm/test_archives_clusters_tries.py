"""Web archives, exact clusters and conversation tries on small made-up tables with odd rows, against round trips and plain computations."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from rillet.llm import warc
from rillet.llm.clustering import cluster_vectors, embedding_clusters
from rillet.llm.prefix_trie import prefix_trie
from rillet.llm.slots import SlotTable
from rillet.llm.vantage import VantageTree

# --- web archives -------------------------------------------------------------

PAGES = "page_id bigint, url string, html string, digest string, row int, first string"


def line_breaks(seed: int, size: int) -> str:
    """Made-up text full of line breaks, which also separate the records of an archive."""
    return "".join(random.Random(seed).choices(("\r\n", "\r", "\n", "WARC/1.1\r\n", "é", "x"), k=size))


def odd_pages() -> list[tuple]:
    texts = [None, "", "\r\n\r\n", "<p>a</p>", "<p>a</p>", "<p>a</p>", line_breaks(1, 90_000), line_breaks(2, 90_000) + "\r\n", "WARC/1.1\r\nContent-Length: 5\r\n\r\n12345\r\n\r\n", "漢😀"]
    return [(9 - i, None if i % 3 == 0 else f"http://a.org/x y\r\n{i}?q#f", text, "d", 1, "f") for i, text in enumerate(texts)]


def archived(spark, pages, folder: str):
    warc.write_archives(pages, folder)
    return warc.assemble_captures(warc.read_records(spark, folder))


def test_archives_give_back_every_page(spark, scratch):
    rows = odd_pages()
    captures = archived(spark, spark.createDataFrame(rows, PAGES).repartition(3), f"{scratch}/archive").collect()
    assert len(captures) == len(rows)
    by_record = {c.record_id: c for c in captures}
    page = {c.record_id: int(c.metadata[0].content.split(": ")[1]) for c in captures}
    html = {r[0]: (r[2] or "").encode() for r in rows}
    for c in captures:
        assert len(c.requests) == len(c.metadata) == 1 and c.requests[0].head.startswith("GET /")
        data = html[page[c.record_id]]
        assert c.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = min(p for p, other in html.items() if other == data)
        if page[c.record_id] == first:
            assert (c.record_type, bytes(c.payload), c.refers_to) == ("response", data, None)
        else:
            assert (c.record_type, bytes(c.payload), page[c.refers_to]) == ("revisit", b"", first)
            assert by_record[c.refers_to].record_type == "response"


def test_small_payloads_are_never_revisits(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{scratch}/archive", revisit_bytes=3)
    kinds = warc.read_records(spark, f"{scratch}/archive").groupBy("record_type").count().collect()
    assert dict(map(tuple, kinds)) == {"request": 4, "metadata": 4, "response": 3, "revisit": 1}


def test_repeated_rows_null_ids_and_empty_tables(spark, scratch):
    same = spark.createDataFrame([(1, "u", "a"), (1, "u", "a"), (None, None, None), (None, None, None)], "page_id bigint, url string, html string")
    captures = archived(spark, same, f"{scratch}/same").collect()
    assert sorted(c.record_type for c in captures) == ["response", "response", "revisit", "revisit"]
    assert sorted(c.metadata[0].content for c in captures) == ["", "", "page_id: 1\r\n", "page_id: 1\r\n"]
    assert archived(spark, same.limit(0), f"{scratch}/none").count() == 0


def record(kind: str, name: str, content: str = "", *others: str) -> str:
    joint = "".join(f"WARC-Concurrent-To: {o}\r\n" for o in others)
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\n{joint}Content-Length: {len(content.encode())}\r\n\r\n{content}\r\n\r\n"


def test_transactions_join_in_both_directions_and_keep_strays(spark, scratch):
    # Made-up archives: each record is compressed on its own, and the parts of a capture lie in different files.
    files = [
        [record("warcinfo", "info", "software: x\r\n"), record("response", "r1", "one", "q1"), record("metadata", "m1", "about one", "r1", "q1"), record("metadata", "m1", "about one", "r1", "q1")],
        [record("request", "q1"), record("response", "r2", "two"), record("request", "q2", "", "r2"), record("metadata", "m2", "a", "r2"), record("metadata", "m3", "b", "r2")],
        [record("metadata", "m4", "stray", "gone"), record("request", "q5")],
    ]
    for k, records in enumerate(files):
        with open(f"{scratch}/{k}.warc.gz", "wb") as out:
            out.write(b"".join(gzip.compress(r.encode()) for r in records))
    found = {
        (c.record_id, bytes(c.payload or b""), tuple(sorted(q.record_id for q in c.requests)), tuple(sorted(m.content for m in c.metadata)))
        for c in warc.assemble_captures(warc.read_records(spark, scratch)).collect()
    }
    assert found == {("r1", b"one", ("q1",), ("about one",)), ("r2", b"two", ("q2",), ("a", "b")), (None, b"", (), ("stray",)), (None, b"", ("q5",), ())}


def test_a_cut_archive_fails(spark, scratch):
    with gzip.open(f"{scratch}/cut.warc.gz", "wb") as out:
        out.write(record("response", "r", "x" * 100).encode()[:-50])
    with pytest.raises(Exception, match="cut short"):
        warc.read_records(spark, scratch).count()


# --- clusters -----------------------------------------------------------------


@pytest.mark.parametrize("centroids,dimensions", [(1, 1), (2, 3), (8, 64), (60, 2)])
def test_vantage_tree_finds_the_nearest_and_breaks_ties(centroids, dimensions):
    pick = np.random.default_rng(centroids)
    nodes, vectors = pick.integers(-3, 4, (centroids, dimensions)), pick.integers(-4, 5, (700, dimensions))
    squares = ((vectors[:, None] - nodes[None]) ** 2).sum(axis=2)
    found, distance = VantageTree(nodes).nearest(vectors)
    assert (found == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()


def plain_clusters(vectors: dict[int, list[float]], clusters: int, rounds: int) -> tuple[dict, list]:
    whole = {i: [int(np.floor(x * 1024)) for x in v] for i, v in vectors.items()}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in whole.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k])] if members[k] else c for k, c in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in whole.items()}, centroids


def test_clusters_equal_plain_rounds(spark):
    pick = random.Random(5)
    good = {i: [pick.choice((-1.5, -0.1, 0.0, 0.2, 1.0)) for _ in range(4)] for i in range(120)}
    good |= {i: good[7] for i in range(200, 260)}
    bad = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [float("nan")] * 4), (905, [float("inf"), 0.0, 0.0, 0.0]), (906, [1e9, 0.0, 0.0, 0.0])]
    rows = [(i, v, "x", 1) for i, v in [*good.items(), *bad]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, cluster string, v int").repartition(3)
    found, centroids = cluster_vectors(table, dimensions=4, clusters=5, rounds=4)
    expected, expected_centroids = plain_clusters(good, 5, 4)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == expected
    assert centroids.tolist() == expected_centroids


def test_clusters_of_few_repeated_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [5.0, 5.0])], "vec_id bigint, embedding array<float>")
    found, centroids = cluster_vectors(table, dimensions=2, clusters=8)
    assert sorted((r.id or 0, r.cluster, r.distance) for r in found.collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert len(centroids) == 3
    assert cluster_vectors(table.limit(0), dimensions=2)[0].count() == 0


def test_cluster_query_adds_up(spark, odd):
    rows = embedding_clusters(spark, odd).collect()
    assert rows and {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    assert sum({r.cluster: r.cluster_inertia for r in rows}.values()) == rows[0].inertia


# --- conversation tries --------------------------------------------------------


def test_slots_are_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64))
    table = SlotTable(keys)
    assert sorted(table[keys].tolist()) == list(range(len(keys)))
    with pytest.raises(KeyError):
        table[np.array([12345], np.uint64)]
    with pytest.raises(ValueError):
        SlotTable(np.array([7, 7], np.uint64))


def plain_trie(paths: dict[int, tuple]) -> dict:
    members, children, leaves, saved, nodes = defaultdict(list), defaultdict(list), {}, {}, {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(map(str, sorted(c for c in members[node] if paths[c] == node)))
        above = min(members[node[:-1]]) if node else None
        nodes[min(members[node]), len(node)] = (above, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
    return nodes


@pytest.mark.parametrize("shard_turns", [1 << 19, 40, 1])
def test_trie_equals_plain_computation(spark, shard_turns):
    # Made-up chat turns: few different ones, so that conversations share beginnings; a third are all alike, and one is long.
    pick = random.Random(3)
    turn = [("user", "hi"), ("user", "hé😀"), ("", ""), ("assistant", "hi"), ("user:", "hi")]
    paths = {c: tuple(pick.choice(turn) for _ in range(pick.randrange(5))) for c in range(-5, 150)}
    paths |= {c: (turn[0], turn[3], turn[1]) for c in range(150, 220)} | {500: tuple(turn[k % 5] for k in range(3000))}
    rows = [(c, None if d == 0 else d, role or None, text or None, "x", 1) for c, path in paths.items() for d, (role, text) in enumerate(path)]
    pick.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "x", 1)], "conv_id bigint, turn bigint, role string, text string, node string, depth int").repartition(4)
    everyone = spark.createDataFrame([(c,) for c in paths], "conv_id bigint")
    found = prefix_trie(turns, everyone, shard_turns).collect()
    expected = plain_trie(paths)
    assert len(found) == len(expected)
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == expected


def test_trie_of_no_conversations_and_of_empty_ones(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_trie(turns).count() == 0
    root = prefix_trie(turns, spark.createDataFrame([(4,), (3,)], "conv_id bigint")).collect()
    assert [tuple(r) for r in root] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
