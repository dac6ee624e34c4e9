"""The training-data operators against plain versions of the same arithmetic, and cases that are easy to get wrong. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from rillet.llm.buffers import CHUNK_BYTES
from rillet.llm.decontamination import benchmark_matches, items_too_short
from rillet.llm.quality_classifier import MOST_WORTH, parent_worth, quality_posteriors
from rillet.llm.quality_rules import jensen_shannon, quality_verdicts
from rillet.llm.repeats import find_repeats
from rillet.llm.sentencepiece_codec import encode_texts, read_model
from rillet.llm.sharding import balanced_shards, group_shards
from rillet.llm.simhash import near_duplicates
from rillet.llm.toxicity import WIDTHS, ConvolutionalClassifier
from rillet.llm.url_filters import filter_captures

WORD = re.compile("[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(("The", "river", "OF", "Stone", "went", "by", "É", "mill")) + str(pick.randrange(90)) for _ in range(words))


def table(spark, texts: list[str | None]):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")


def fingerprint(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_plain_bit_counts(spark):
    texts = [prose(k, k) for k in range(12)] + [prose(1, 30) * 3, "A b\tC\nd  E", " x Y"]
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in near_duplicates(table(spark, texts)).collect()} == dict(enumerate(map(fingerprint, texts)))


def test_symbols_and_repeated_lines_equal_plain_counts(spark):
    texts = ["a #*\n\n \na #*\nb|<>\n b|<>", "$%&\r\n$%&\r\n$%&", "x\n\nx\nX\n", None, "\n\n"]

    def repeated(lines: list[str]) -> int:
        return sum(line in lines[:k] for k, line in enumerate(lines) if WORD.search(line))

    want = {k: (len(re.findall(r"[#*$%&|<>]", t or "")), repeated((t or "").split("\n"))) for k, t in enumerate(texts)}
    assert {r.doc_id: (r.n_symbols, r.n_dup_lines) for r in quality_verdicts(table(spark, texts)).collect()} == want


def test_distance_equals_the_formula():
    pick = np.random.default_rng(3)
    counts, shares = pick.integers(0, 4, (50, 6)), np.array([0.5, 0.25, 0.125, 0.125, 0, 0])
    for row, got in zip(counts, jensen_shannon(counts, shares)):
        p = [x / row.sum() for x in row] if row.sum() else shares
        parts = [a * math.log2(2 * a / (x + y)) for x, y in zip(p, shares) for a in (x, y) if a]
        assert got == pytest.approx(math.sqrt(max(sum(parts) / 2, 0)), abs=1e-7)


def test_toxicity_equals_a_plain_convolution():
    pick = np.random.default_rng(5)
    texts = [pick.integers(0, 60, n) for n in [0, 1, 2, 3, 40, *pick.integers(5, 30, 60)]]
    model = ConvolutionalClassifier(texts, np.array([int(7 in t) for t in texts]))
    p, place = model.parameters, {int(b): k for k, b in enumerate(model.known, 1)}
    got = model.log_odds(np.concatenate(texts).astype(np.int64), np.concatenate(([0], np.cumsum([len(t) for t in texts]))))
    for text, odds in zip(texts, got):
        words = [p["words"][place.get(int(b), 0)] for b in text] + [p["words"][0]] * max(WIDTHS)
        pooled = [np.max([sum(words[i + k] @ p[f"filters{w}"][k] for k in range(w)) for i in range(len(words) - w + 1)], axis=0) + p[f"offsets{w}"] for w in WIDTHS]
        assert odds == pytest.approx(float(np.maximum(np.concatenate(pooled), 0) @ p["out"] + p["bias"][0]), abs=1e-3)


def least_capacity(sizes: list[int], shards: int) -> int:
    best = [0] + [math.inf] * len(sizes)
    for _ in range(shards):
        best = [0] + [min(max(best[j], sum(sizes[j:i])) for j in range(i)) for i in range(1, len(sizes) + 1)]
    return best[-1]


@pytest.mark.parametrize("seed", range(4))
def test_largest_shard_is_as_small_as_can_be(spark, seed):
    pick = random.Random(seed)
    sizes = [pick.choice((1, 2, 5, 30, 100)) for _ in range(pick.randrange(3, 25))]
    loads = defaultdict(int)
    placed = group_shards(spark.createDataFrame(list(enumerate(sizes)), "group bigint, size bigint"), 4).orderBy("group").collect()
    for row in placed:
        loads[row.shard] += sizes[row.group]
    assert [r.shard for r in placed] == sorted(r.shard for r in placed) and len(placed) == len(sizes)
    assert max(loads.values()) == least_capacity(sizes, 4)


def test_shards_of_documents_are_nearly_equal(spark):
    rows = balanced_shards(table(spark, [prose(k, k % 50) for k in range(800)]), 4).groupBy("shard").agg(F.sum("size").alias("load"), F.max("size").alias("largest")).collect()
    mean = sum(r.load for r in rows) / 4
    assert len(rows) == 4 and all(abs(r.load - mean) <= 2 * max(r.largest for r in rows) for r in rows)


def test_sites_that_agree_with_their_parent_lean_on_it(spark):
    alike = spark.createDataFrame([(h, 10, 10 * rate) for h, rate in (("a", 0.9), ("b", 0.1)) for _ in range(5)], "host string, n bigint, good double")
    assert parent_worth(alike, ["host"]) == MOST_WORTH
    assert parent_worth(alike, []) < 5
    apart = spark.createDataFrame([("a", 10, 10.0), ("a", 10, 0.0)], "host string, n bigint, good double")
    assert parent_worth(apart, ["host"]) == 1


def test_site_rates_equal_plain_arithmetic(spark):
    sites = [("h1", "a")] * 12 + [("h1", "b")] * 3 + [("h2", "a")] * 9 + [("h3", None)]
    rows = [(k, prose(k, 40) + " %% ##" * (20 if (k % 3 == 0) == (host == "h1") else 0), host, path) for k, (host, path) in enumerate(sites * 8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, host string, path string")
    labels = docs.select("doc_id", F.col("text").contains("%").cast("int").alias("quality"))
    found = {r.doc_id: r for r in quality_posteriors(docs, labels, F.col("host"), F.col("path")).collect()}
    hosts, paths = defaultdict(list), defaultdict(list)
    for k, _, host, path in rows:
        hosts[host].append(found[k].text_score)
        paths[host, path].append(found[k].text_score)
    total = [x for scores in hosts.values() for x in scores]
    host_worth = parent_worth(spark.createDataFrame([(len(x), sum(x)) for x in hosts.values()], "n bigint, good double"), [])
    path_worth = parent_worth(spark.createDataFrame([(h, len(x), sum(x)) for (h, _), x in paths.items()], "host string, n bigint, good double"), ["host"])
    for k, _, host, path in rows:
        own = found[k].text_score
        everywhere = (sum(total) - own) / (len(total) - 1)
        host_rate = (sum(hosts[host]) - own + host_worth * everywhere) / (len(hosts[host]) - 1 + host_worth)
        want = (sum(paths[host, path]) - own + path_worth * host_rate) / (len(paths[host, path]) - 1 + path_worth)
        assert found[k].site_rate == pytest.approx(want, abs=1e-6)


def test_short_benchmark_items_are_reported_not_searched(spark):
    items = spark.createDataFrame([(1, "the"), (2, "  a  b  " + " " * 40), (3, None), (4, prose(1, 10))], "item_id bigint, text string")
    docs = table(spark, ["these others gather there", prose(2, 5) + " " + prose(1, 10)])
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()} == {(1, 4)}
    assert {r.item_id for r in items_too_short(items).collect()} == {1, 2, 3}


def test_a_site_taken_off_one_list_stays_on_the_other(spark):
    day = lambda month: datetime(2025, month, 1)
    entries = spark.createDataFrame([("a.org", "spam", "add", day(1)), ("a.org", "gambling", "add", day(2)), ("a.org", "gambling", "remove", day(3))], "target string, category string, action string, listed_at timestamp")
    captures = spark.createDataFrame([(m, "http://a.org/", day(m)) for m in (1, 2, 4)], "capture_id int, url string, fetched_at timestamp")
    assert {r.capture_id: r.match.category for r in filter_captures(captures, entries).collect()} == {1: "spam", 2: "gambling", 4: "spam"}
    assert filter_captures(captures.limit(0), entries).count() == 0
    assert filter_captures(captures, entries.limit(0)).filter("NOT blocked AND match IS NULL").count() == 3


def test_a_missing_id_is_not_read_from_the_text(spark):
    shared = prose(7, 20)
    rows = [(None, "1|" + shared), (1, shared)]
    found = {r.doc_id: bytes(r.kept) for r in find_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), 60).collect()}
    assert found == {None: b"1|", 1: b""}


def test_texts_longer_than_a_chunk_are_taken_whole(spark):
    long = prose(11, CHUNK_BYTES // 6)
    assert len(long.encode()) > CHUNK_BYTES
    docs = table(spark, [prose(1, 60), long, prose(2, 60) + "\n" + long[-500:]])
    assert {r.doc_id: r.n_words for r in quality_verdicts(docs).collect()}[1] == len(WORD.findall(long))
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in near_duplicates(docs).collect()}[1] == fingerprint(long)
    assert {r.doc_id: len(r.kept) for r in find_repeats(docs, 300).collect()}[1] == len(long[:-500].encode())
    model = read_model()
    ids = {r.doc_id: r.token_ids for r in encode_texts(docs, model).collect()}[1]
    assert np.frombuffer(ids, "<u4").tolist() == sentencepiece.SentencePieceProcessor(model_proto=model).encode(long, add_bos=True, add_eos=True)
