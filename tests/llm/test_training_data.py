"""The training-data operators on small made-up tables with odd rows, against brute force, exact round trips or known answers."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from rillet.llm import repeats, simhash
from rillet.llm.buffers import Texts
from rillet.llm.components import connected_components
from rillet.llm.decontamination import benchmark_matches, closest_end, letter_masks
from rillet.llm.lm_scoring import backoff_scores
from rillet.llm.quality_classifier import quality_posteriors
from rillet.llm.quality_rules import quality_verdicts
from rillet.llm.repeats import find_repeats
from rillet.llm.sentencepiece_codec import PieceCodec, decode_ids, encode_texts, read_model
from rillet.llm.sharding import balanced_shards
from rillet.llm.simhash import near_duplicates
from rillet.llm.toxicity import toxicity_scores, train_classifier
from rillet.llm.url_filters import filter_captures

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, start string, row string, anchor int, score string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(("the", "river", "of", "stone", "went", "by", "an", "old", "mill", "and", "quiet")) + str(pick.randrange(40)) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Made-up documents: null, empty and very long texts, copies, repeated rows, null columns and names that operators use themselves."""
    shared = prose(99, 60)
    texts = [None, "", " \n\t ", "one", prose(1, 80), prose(1, 80), prose(2, 70) + "\n" + shared, shared + " é漢😀 " + prose(3, 50), "ab " * 300, prose(4, 30_000), prose(5, 90), prose(5, 90) + " x"]
    rows = [(i, text, None if i % 5 == 0 else "en", None if i % 4 == 0 else "site", None, "s", "r", 1, "x") for i, text in enumerate(texts)]
    return [*rows, rows[4]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i not in (0, 1, 2, 3, 8)), i % 2) for i in range(12)], "doc_id bigint, quality int, toxic int")


def covered(texts: list[str], length: int) -> list[list[bool]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        reach, flags = 0, []
        for i in range(len(d)):
            if i + length <= len(d) and seen[d[i : i + length]] > 1:
                reach = i + length
            flags.append(i < reach)
        out.append(flags)
    return out


@pytest.mark.parametrize("block_bytes", [repeats.BLOCK_BYTES, 300])
def test_repeats_equal_brute_force(docs, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)  # the small one sends most passages through their strings
    rows = find_repeats(docs, 60).collect()
    assert len(rows) == docs.count()
    for row, flags in zip(rows, covered([r.text for r in rows], 60)):
        data = (row.text or "").encode()
        assert bytes(row.kept) == bytes(b for b, gone in zip(data, flags) if not gone)
        assert sum(s.stop - s.start for s in row.repeats) == sum(flags)


def test_simhash_groups_equal_all_pairs(docs):
    rows = near_duplicates(docs).collect()
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows}
    assert len(rows) == docs.count() and prints[0] == prints[1] == prints[2] == 0
    text = odd_rows()[3][1]
    assert prints[3] == xxhash.xxh64_intdigest(text, 42)
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: r.component_id for r in rows} == root


def test_large_buckets_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)
    prints = spark.createDataFrame([((1 << a) | (1 << b),) for a in range(12) for b in range(a)], "fingerprint bigint")
    roots = connected_components(simhash.near_links(prints, 4)).collect()
    assert len(roots) == 65 and {r.root for r in roots} == {3}


def test_tokens_equal_the_library(docs):
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in decode_ids(encode_texts(docs, model), model).collect():
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.decoded == library.decode(ids)


def test_random_texts_and_ids_equal_the_library():
    model, pick = read_model(), random.Random(3)
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCodec(model)
    letters = ["a", "e", " ", "  ", "th", "in", "\n", "é", "漢", "😀", "1", ",", "▁", "\0"]
    texts = ["".join(pick.choices(letters, k=pick.randrange(40))) for _ in range(2000)]
    encoded = codec.encode(Texts(pa.RecordBatch.from_pydict({"text": texts})))
    assert [np.frombuffer(x, "<u4").tolist() for x in encoded] == [library.encode(t, add_bos=True, add_eos=True) for t in texts]
    for _ in range(2000):
        ids = [pick.choice([0, 1, 2, 28705, pick.randrange(3, 259), pick.randrange(32000)]) for _ in range(5)]
        assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_quality_counts_equal_plain_counts(docs):
    for row in quality_verdicts(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = WORD.findall(row.text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_small_languages_have_their_own_reference(spark):
    # Made-up prose: much English, a little in Greek letters, and too little in Cyrillic letters for a reference.
    greek, cyrillic = str.maketrans("abcdefghijklmnopqrstuvwxyz", "αβψδεφγηιξκλμνοπζρστθωχυςά"), str.maketrans("abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопярстувшыжз")
    plain = lambda seed, words: re.sub("[0-9]", "", prose(seed, words))
    rows = [(k, "en", plain(k, 50_000)) for k in range(40)]
    rows += [(100 + k, "el", plain(k, 150).translate(greek)) for k in range(10)] + [(200, "ru", plain(1, 150).translate(cyrillic)), (201, "el", plain(2, 150))]
    found = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, lang string, text string")).collect()}
    assert all(found[100 + k].class_distance < 0.32 and found[100 + k].word_distance < 0.45 for k in range(10))
    assert found[200].class_distance is None and found[200].word_distance is None
    assert found[201].class_distance > 0.32 and not found[201].kept


def test_null_languages_are_compared_with_all_together(spark):
    # Made-up texts: those without a language are in capitals, unlike the rest.
    rows = [(k, "en", prose(k, 500)) for k in range(20)] + [(100 + k, None, prose(k, 500).upper()) for k in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    assert quality_verdicts(docs).filter("doc_id >= 100 AND class_distance > 0.3").count() == 5
    assert quality_verdicts(docs.withColumn("text", F.lit(" "))).filter("NOT kept AND class_distance IS NULL").count() == 25


@pytest.mark.parametrize("order", [2, 3, 4])
def test_backoff_scores_equal_plain_counts(docs, order):
    rows = docs.collect()
    words = [WORD.findall(r.text or "") for r in rows]
    seen = Counter(tuple(ws[k : k + n]) for ws in words for n in range(1, order + 1) for k in range(len(ws) - n + 1))
    want = []
    for row, ws in zip(rows, words):
        total = 0.0
        for k in range(len(ws)):
            score = math.log10(max(seen[ws[k],] - 1, 0.4) / (sum(map(len, words)) - 1))
            for n in range(2, min(order, k + 1) + 1):
                gram = tuple(ws[k + 1 - n : k + 1])
                score = math.log10((seen[gram] - 1) / (seen[gram[:-1]] - 1)) if seen[gram] > 1 else score + math.log10(0.4)
            total += score
        want.append((row.doc_id, len(ws), round(total, 4)))
    assert sorted((r.doc_id, r.n_words, round(r.log10_score, 4)) for r in backoff_scores(docs, order).collect()) == sorted(want)


def test_fluency_looks_beyond_word_pairs(spark):
    # Made-up texts: every pair of the last one is common, but no three words in a row are.
    texts = ["a b c"] * 20 + ["x b y"] * 20 + ["a b y"]
    scores = {r.doc_id: r.log10_score for r in backoff_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert scores[40] < scores[20] - 0.3


def edit_distance(item: str, text: str) -> int:
    column = best = list(range(len(item) + 1))
    least = len(item)
    for letter in text:
        best = [0]
        for i, x in enumerate(item, 1):
            best.append(min(column[i] + 1, best[-1] + 1, column[i - 1] + (x != letter)))
        column, least = best, min(least, best[-1])
    return least


def test_bit_parallel_distance_equals_the_table():
    pick = random.Random(5)
    for _ in range(500):
        item, text = "".join(pick.choices("abc", k=pick.randint(1, 12))), "".join(pick.choices("abc", k=pick.randrange(20)))
        assert closest_end(letter_masks(item), len(item), text)[0] == edit_distance(item, text)


def test_benchmark_items_are_found_with_a_few_edits(spark, docs):
    item = prose(99, 20)
    edited = prose(2, 10) + item.replace("o", "0", 3)
    items = spark.createDataFrame([(1, item), (2, prose(77, 20)), (3, None), (4, ""), (5, edited[:150])], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()} == {(6, 1), (7, 1)}
    changed = spark.createDataFrame([(1, edited)], "doc_id bigint, text string")
    assert [(r.item_id, r.distance) for r in benchmark_matches(changed, items.filter("item_id = 1")).collect()] == [(1, 3)]


def test_shards_are_gapless_and_keep_copies_together(docs):
    rows = balanced_shards(docs, 4).join(docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert len(rows) == docs.count() and {r.shard for r in rows} <= set(range(4))
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert len({(r.text or "", r.shard) for r in rows}) == len({r.text or "" for r in rows})
    assert all(r.size == len((r.text or "").encode()) + 1 for r in rows)


def test_list_entries_hold_from_their_time_to_the_next(spark):
    day = lambda month: datetime(2025, month, 1)
    entries = [("Spam.example", "spam", "add", day(2)), ("spam.example", "spam", "remove", day(4)), ("a.org/x", "path", "add", day(1)), ("a.org", "old", "remove", day(1)), (None, "n", "add", day(1)), ("b.org", "c", "add", None), ("C.org/Casino", "path", "add", day(1))]
    urls = [("http://www.spam.example/p?q", 1), ("http://www.spam.example/p", 2), ("http://www.spam.example/p", 4), ("https://u@a.org:80/x/y#z", 3), ("http://a.org/xy", 3), ("http://notspam.example/", 3), (None, 3), ("", 3), ("http://c.org/Casino/x", 3), ("http://c.org/casino/x", 3)]
    captures = spark.createDataFrame([(i, u, day(m), "clash") for i, (u, m) in enumerate(urls)] + [(99, "http://a.org/x", None, "clash")], "capture_id bigint, url string, fetched_at timestamp, blocked string")
    found = filter_captures(captures, spark.createDataFrame(entries, "target string, category string, action string, listed_at timestamp"))
    assert {r.capture_id for r in found.collect() if r.blocked} == {1, 3, 8}
    assert found.count() == 11


def test_classifiers_learn_what_marks_a_class(spark):
    # Made-up insults mark the toxic texts, and symbols the poor ones.
    rows = [(i, prose(i, 60) + (" you vile rotten creature" if i % 3 == 0 else "") + (" %% ##" * 40 if i % 4 == 0 else ""), "host", "en") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    labels = spark.range(600).selectExpr("id AS doc_id", "int(id % 3 = 0) AS toxic", "int(id % 4 <> 0) AS quality")
    toxic = toxicity_scores(docs, train_classifier(docs, labels.filter("doc_id % 5 <> 0"))).join(labels, "doc_id").filter("doc_id % 5 = 0")
    assert toxic.filter((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count() >= 0.9 * toxic.count()
    good = quality_posteriors(docs, labels.filter("doc_id % 5 <> 0"), F.col("source"), F.col("lang")).join(labels, "doc_id").filter("doc_id % 5 = 0")
    assert good.filter(F.col("kept") == (F.col("quality") == 1)).count() >= 0.9 * good.count()


def test_odd_rows_pass_the_classifiers(docs, labels):
    assert toxicity_scores(docs, train_classifier(docs, labels)).filter("score BETWEEN 0 AND 1").count() == docs.count()
    assert quality_posteriors(docs, labels, F.col("source"), F.col("lang")).filter("score BETWEEN 0 AND 1").count() == docs.count()


def test_empty_tables_give_empty_results(spark, docs, labels):
    none, no_labels, model = docs.limit(0), labels.limit(0), read_model()
    items = spark.createDataFrame([(1, prose(1, 20))], "item_id bigint, text string")
    for result in (
        find_repeats(none), near_duplicates(none), encode_texts(none, model), quality_verdicts(none), backoff_scores(none), benchmark_matches(none, items), balanced_shards(none),
        toxicity_scores(none, train_classifier(none, no_labels)), quality_posteriors(none, no_labels, F.col("source"), F.col("lang")),
    ):
        assert result.count() == 0
    assert benchmark_matches(docs, items.limit(0)).count() == 0


def test_pipeline_stages_take_odd_rows(spark, docs, labels, scratch):
    docs = docs.drop("start", "row", "anchor", "score")
    labels.write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(5, 90)[:200])], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs, docs.limit(0)):
            result = stage(spark, table, scratch)
            assert result.count() <= table.count()
            assert name == corpus_pipeline.STAGES[-1][0] or result.columns == docs.columns


def test_pipeline_stages_tell_rows_with_null_or_shared_ids_apart(spark, scratch):
    # Made-up documents: good ones, and poor ones full of symbols, some without an id and some with the id of another.
    poor, item = " %% ##" * 40, prose(999, 20)
    rows = [(k, prose(k, 60) + (poor if k % 4 == 0 else "")) for k in range(600)]
    odd = [(None, prose(1001, 60)), (None, prose(1002, 60)), (None, prose(1003, 60) + poor), (1, prose(1004, 60)), (1, prose(1005, 60) + poor)]
    docs = spark.createDataFrame([(i, t, "en", "host", len(t)) for i, t in rows + odd], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.range(600).selectExpr("id AS doc_id", "int(id % 4 <> 0) AS quality").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = lambda table: sorted(r.text for r in table.filter("doc_id IS NULL OR doc_id = 1").collect())
    good = corpus_pipeline.keep_good_quality(spark, docs, scratch)
    assert texts(good) == sorted([rows[1][1], odd[0][1], odd[1][1], odd[3][1]])

    different = [(None, prose(1, 90)), (None, prose(2, 90)), (None, prose(3, 90) + item), (7, prose(4, 90)), (7, prose(5, 90)), (7, prose(6, 90) + item)]
    docs = spark.createDataFrame([(i, t, "en", "host", len(t)) for i, t in [*different, different[0], (8, different[4][1])]], docs.schema)
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch)
    assert sorted(r.text for r in single.collect()) == sorted(t for _, t in different)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, single, scratch)
    assert sorted(r.text for r in clean.collect()) == sorted(different[k][1] for k in (0, 1, 3, 4))
