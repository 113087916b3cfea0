from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from repoflux.llm.mixing import mix_sources, source_targets
from repoflux.llm.ordering import number_rows
from repoflux.llm.sharding import permute, shuffle_into_shards
from tests.llm.made_up import documents, prose


@pytest.mark.parametrize("n", [1, 2, 3, 5, 7, 16, 17, 1000])
def test_permutation(spark, n):
    numbers = [r[0] for r in spark.range(n).select(permute(F.col("id"), n)).collect()]
    assert sorted(numbers) == list(range(n))


def test_numbers_follow_the_order_and_ties_share_it(spark):
    rows = spark.range(500).select((F.col("id") % 3).alias("x"))
    numbered = sorted((r.row_number, r.x) for r in number_rows(rows, F.col("x").desc()).collect())
    assert [n for n, _ in numbered] == list(range(500))
    assert [x for _, x in numbered] == sorted((i % 3 for i in range(500)), reverse=True)


def test_shards_differ_by_one_row_and_reruns_agree(spark):
    docs = documents(spark, [None, "", "é", *[prose(i, 5) for i in range(47)]])
    first = shuffle_into_shards(docs, 16).collect()
    assert sorted(first) == sorted(shuffle_into_shards(docs.repartition(3), 16).collect())
    slots = defaultdict(list)
    for row in first:
        slots[row.shard].append(row.slot)
    assert {len(s) for s in slots.values()} == {3, 4}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.doc_id: r.size for r in first if r.doc_id < 3} == {0: 1, 1: 1, 2: 3}
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def by_hand(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share out step by step: cap what is above its limit, share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        share = left / sum(weight[n] for n in open_)
        full = {n for n in open_ if share * weight[n] > 2 * sizes[n]}
        for n in full or open_:
            target[n] = 2 * sizes[n] if full else share * weight[n]
        left -= sum(target[n] for n in full)
        open_ = open_ - full if full else set()
    return target


def test_targets(spark):
    for sizes in ({"a": 100, "b": 50, "c": 900, None: 10}, {"a": 5}, {"a": 1, "b": 1000}, {"": 0, "b": 7}):
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
        assert {r.source: pytest.approx(r.target) for r in rows.collect()} == by_hand(sizes)


def test_mix_meets_targets_within_one_document(spark):
    texts = [prose(i, 1 + i % 90) for i in range(600)] + [None, ""]
    rows = mix_sources(documents(spark, texts, ["x", "x", "y", None])).collect()
    assert len(rows) == len(texts)
    taken, target = Counter(), {}
    for row in rows:
        assert 0 <= row.copies <= 2
        taken[row.source] += row.copies * row.size
        target[row.source] = row.target
    assert all(abs(taken[s] - target[s]) <= 90 for s in target)
