from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from repoflux.llm import near_duplicates, repeated_passages
from repoflux.llm.near_duplicates import group_near_duplicates
from repoflux.llm.repeated_passages import find_repeats, remove_spans
from repoflux.llm.run_length_index import RunLengthIndex
from tests.llm.made_up import documents, prose


def versions(text: str, n: int, edits: int, seed: int) -> list[str]:
    """Copies of a text with a few words replaced in each."""
    dice, words = random.Random(seed), text.split()
    copies = []
    for i in range(n):
        copy = list(words)
        for at in dice.sample(range(len(words)), edits):
            copy[at] = f"edit{i}"
        copies.append(" ".join(copy))
    return copies


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 8)  # groups then span several blocks
    base = prose(1, 150)
    texts = [None, "", "one two", "One\ttwo ", "three", base.upper(), *versions(base, 40, 3, 1), *versions(base, 10, 1, 2)]
    texts += [prose(i, 80) for i in range(20)] + [base] * 5
    sets = []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, one in enumerate(sets):
            for j, other in enumerate(sets):
                if one and 100 * len(one & other) >= 85 * len(one | other):
                    root[i] = min(root[i], root[j])
    rows = group_near_duplicates(documents(spark, texts), min_similarity=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))
    }


def test_no_documents(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert group_near_duplicates(docs).count() == 0
    assert remove_spans(docs, find_repeats(docs)).count() == 0


def test_texts_without_repeats_store_nothing(spark):
    docs = documents(spark, [prose(i, 5_000) for i in range(20)])
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.rglob("part-*"))
    assert find_repeats(docs).count() == 0
    assert sum(file.stat().st_size for file in set(folder.rglob("part-*")) - before) < 10_000


@pytest.mark.parametrize("least", [1, 3, 8, 20])
def test_index_finds_all_repeats(least):
    dice = random.Random(least)
    for _ in range(100):
        strings = [bytes(dice.choices(b"ab\0", k=dice.choice([0, 1, 5, 30, 60]))) for _ in range(dice.randint(1, 6))]
        strings.append(strings[0] + b"x" + strings[0])
        count = Counter(s[i : i + least] for s in strings for i in range(len(s) - least + 1))
        assert [hits.tolist() for hits in RunLengthIndex(strings).repeated(least)] == [
            [i for i in range(len(s) - least + 1) if count[s[i : i + least]] > 1] for s in strings
        ]


def test_index_takes_little_room():
    strings = [prose(i % 50, 50).encode() + prose(i, 5).encode() for i in range(1_000)]
    tracemalloc.start()
    RunLengthIndex(strings).repeated(200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 70 * sum(map(len, strings))


def test_lots_hold_whole_pieces_and_end_when_full():
    pieces, sizes = np.repeat(np.arange(-50, 50), 40), np.full(4_000, 300)
    firsts, ends = zip(*repeated_passages.lots(pieces, sizes))
    assert (firsts[0], *ends) == (*firsts, 4_000)
    assert all(first % 40 == 0 for first in firsts)
    assert max(np.subtract(ends, firsts)) * 300 <= repeated_passages.LOT_BYTES + 40 * 300


@pytest.mark.parametrize("per_piece", [4096, 3])
def test_removed_passages_equal_brute_force(spark, monkeypatch, per_piece):
    monkeypatch.setattr(repeated_passages, "EXTRACTS_PER_PIECE", per_piece)
    shared = [prose(100, 60), "é" * 130, prose(101, 33)]
    texts = [f"{prose(i, i)} {shared[i % 3]}{prose(50 + i, 20)}" for i in range(12)]
    texts += [None, "", "x" * 199, "y" * 200, "z" * 201, prose(7, 50) * 2, texts[0], texts[3][:250]]
    data = [(text or "").encode() for text in texts]
    count = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    docs = documents(spark, texts)
    for row in remove_spans(docs, find_repeats(docs)).collect():
        own = data[row.doc_id]
        gone = {at for i in range(len(own) - 199) if count[own[i : i + 200]] > 1 for at in range(i, i + 200)}
        assert row.cut.kept == bytes(b for i, b in enumerate(own) if i not in gone), row.doc_id
        assert (row.cut.n_bytes, row.cut.n_removed) == (len(own), len(gone))
        assert row.cut.n_spans == sum(i - 1 not in gone for i in gone)


def test_pipeline_stages(spark):
    passage = prose(9, 60)
    texts = [prose(i, 150) for i in range(30)] + [prose(0, 150), "$$$ %%% " * 50, None]
    texts += [f"{prose(40, 200)} {passage}", f"{prose(41, 200)} {passage}"]
    docs = documents(spark, texts, ["a", "b", None]).repartition(2)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        columns, docs = docs.columns, stage(spark, docs, "").checkpoint()
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == set(range(35)) - {31, 32}
    assert set(kept[1]) == set(kept[0]) - {30}
    assert set(kept[2]) == set(kept[1])
    assert passage not in kept[2][33] and passage not in kept[2][34]
    assert kept[2][5] == texts[5]
    tokens = corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert Counter(r.text for r in tokens) == Counter(r.text for r in docs.collect())


def test_repeated_rows_keep_their_text_once(spark):
    docs = documents(spark, [prose(1, 150), prose(2, 150)])
    without_id = docs.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long"))
    docs = docs.union(docs.where("doc_id = 0")).union(without_id)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_repeated_passages):
        docs = stage(spark, docs, "").checkpoint()
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter(
        [(0, prose(1, 150)), (1, prose(2, 150)), (None, prose(2, 150))]
    )


def test_stages_hand_on_columns_of_any_name(spark):
    docs = documents(spark, [prose(i % 5, 80) for i in range(12)], ["a", "b", None])
    for name in ("cut", "copy", "copies", "_doc_id", "count", "others", "document", "number", "ids", "words", "size"):
        docs = docs.withColumn(name, F.lit(name))
    for _, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, docs, "")
        assert left.dtypes == docs.dtypes
        assert all(row.cut == "cut" and row._doc_id == "_doc_id" and row.copies == "copies" for row in left.collect())
        assert stage(spark, docs.limit(0), "").count() == 0
    assert corpus_pipeline.encode_texts(spark, docs, "").count() == 12


def test_a_stopped_run_goes_on_with_the_next_stage(spark, tmp_path, monkeypatch):
    documents(spark, [prose(i, 80) for i in range(6)]).write.parquet(f"{tmp_path}/in/documents.parquet")
    done = []

    def stage(name, stop=False):
        def apply(spark, docs, sf_dir):
            done.append(name)
            if stop:
                raise RuntimeError("made-up stop")
            return docs.withColumn(name, F.lit(1))
        return name, apply

    root, folder = f"{tmp_path}/in", f"{tmp_path}/out"
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two", stop=True)])
    with pytest.raises(RuntimeError, match="made-up stop"):
        corpus_pipeline.run(spark, root, folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two"), stage("three")])
    result = corpus_pipeline.run(spark, root, folder)
    assert done == ["one", "two", "two", "three"]
    assert result.columns[-3:] == ["one", "two", "three"] and result.count() == 6
