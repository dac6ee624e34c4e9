"""Nearest items by shared members, against plain set arithmetic on random links with a few very long lists."""

from __future__ import annotations

import random

import pytest

from rillet.operators.overlaps import closest_by_overlap


def plain_closest(links: set[tuple[str, int]], top: int) -> set[tuple]:
    members: dict[str, set[int]] = {}
    for item, member in links:
        members.setdefault(item, set()).add(member)
    rows = set()
    for item, own in members.items():
        scored = [(-len(own & theirs) / len(own | theirs), -len(own & theirs), other) for other, theirs in members.items() if other != item and own & theirs]
        rows |= {(item, rank, other, -shared, -similarity) for rank, (similarity, shared, other) in enumerate(sorted(scored)[:top], 1)}
    return rows


@pytest.mark.parametrize("long_list", [0, 3, 12, 1000])
def test_nearest_items_equal_plain_sets_however_lists_are_split(spark, long_list):
    rng = random.Random(long_list)
    items = [f"i{n:02d}" for n in range(60)]
    # Two members have nearly everything, a third of all links; many items have no other member and tie.
    links = {(item, member) for item in items for member in (900, 901) if rng.random() < 0.9}
    links |= {(rng.choice(items[:40]), rng.randrange(25)) for _ in range(120)}
    rows = [*links, *list(links)[:20], (None, 1), ("i00", None), ("alone", 77)]
    got = closest_by_overlap(spark.createDataFrame(rows, "item string, member int"), top=4, long_list=long_list)
    assert {tuple(r) for r in got.collect()} == plain_closest(links | {("alone", 77)}, 4)


def test_no_links_give_no_neighbours(spark):
    assert closest_by_overlap(spark.createDataFrame([], "item string, member int")).count() == 0


def test_sparse_links_in_wide_blocks_equal_plain_sets(spark):
    rng = random.Random(7)
    links = {(f"i{rng.randrange(900):03d}", rng.randrange(700)) for _ in range(1500)}
    got = closest_by_overlap(spark.createDataFrame([*links], "item string, member int"))
    assert {tuple(r) for r in got.collect()} == plain_closest(links, 5)


def shuffled_rows(node) -> int:
    """Rows that the shuffles of a finished plan wrote."""
    kind, metric = node.getClass().getSimpleName(), node.metrics().get("shuffleRecordsWritten")
    inner = [node.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [node.plan()] if kind.endswith("QueryStageExec") else [node.children().apply(i) for i in range(node.children().size())]
    return (metric.get().value() if metric.isDefined() else 0) + sum(map(shuffled_rows, inner))


def test_pairs_of_items_are_not_shuffled(spark):
    items = 400
    links = spark.range(items * 3).selectExpr(f"id % {items} AS item", f"id div {items} AS member")
    related = closest_by_overlap(links)
    assert len(related.collect()) == items * 5
    assert shuffled_rows(related._jdf.queryExecution().executedPlan()) < items * items / 4
