from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import permutations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from repoflux.llm import collocations, exact_duplicates, filter_audit, queries
from tests.llm.made_up import SCHEMA, documents, prose

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def reference(root: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM read_parquet('{root}/documents.parquet')")
    sql = (exact_duplicates.__file__).replace(".py", ".sql")
    with open(sql) as file:
        return sorted(con.execute(file.read()).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equal_texts_match_reference_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert sorted(map(tuple, queries.equal_texts(spark, root).collect())) == reference(root)


def test_one_row_of_each_text_stays(spark):
    texts = ["a b", "a \t\nb", " a b", None, "", "x", "a b", " ", "a b" * 300_000]
    # Made-up ids: one is missing, and one is given to two rows of the same text.
    ids = [7, 3, 1, None, 9, None, 3, 4, 5]
    rows = [(i, t, None, None, None, "x", 1, 1) for i, t in zip(ids, texts)]
    found = exact_duplicates.find_exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    digest = hashlib.sha256(b"a b").hexdigest()
    same = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found if r.text_sha256 == digest)
    assert same == [(3, 3, 3, False), (3, 3, 3, True), (7, 3, 3, False)]
    empty = [r for r in found if r.text_sha256 == hashlib.sha256(b"").hexdigest()]
    assert {(r.doc_id, r.keep_id, r.kept) for r in empty} == {(None, 9, False), (9, 9, True)}
    assert sum(r.kept for r in found) == len({r.text_sha256 for r in found}) == 6


def test_runs_meet_over_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "FAN", 3)
    docs = documents(spark, [f"text {i % 37 if i % 3 else 0}" for i in range(400)]).repartition(20)
    found = exact_duplicates.find_exact_duplicates(docs).collect()
    text = {i: i % 37 if i % 3 else 0 for i in range(400)}
    sizes, first = Counter(text.values()), {}
    for i, t in text.items():
        first.setdefault(t, i)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == {
        i: (first[t], sizes[t], i == first[t]) for i, t in text.items()
    }
    assert exact_duplicates.find_exact_duplicates(docs.limit(0)).count() == 0


def test_merged_runs_are_sorted_and_add_up():
    runs = []
    for seed in range(5):
        run = np.zeros(50, exact_duplicates._RECORD)
        run["digest"] = [b"%032d" % n for n in np.random.default_rng(seed).integers(0, 60, 50)]
        run["doc_id"], run["size"] = np.arange(50) * 5 + seed, 1
        runs.append(exact_duplicates.merge_runs([run]))
    merged = exact_duplicates.merge_runs(runs)
    assert merged["size"].sum() == 250
    assert (merged["digest"][1:] > merged["digest"][:-1]).all()
    for record in merged:
        assert record["doc_id"] == min(r["doc_id"][r["digest"] == record["digest"]].min(initial=999) for r in runs)


# Filters ----------------------------------------------------------------------


def audit_by_hand(docs: list[tuple], labels: dict[int, tuple]) -> list[tuple]:
    """Apply the filters one after another in every order."""
    first: dict[str, int] = {}
    for doc_id, text, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", doc_id)
    parts = defaultdict(list)
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        parts[lang or ""].append((fails, labels.get(doc_id, (None, None))))
    rows = []
    for part, members in parts.items():
        shapley, steps = Counter(), []
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if m[0][name]]
                left = [m for m in left if not m[0][name]]
                shapley[name] += len(gone)
                failing = [m for m in members if m[0][name]]
                unique = sum(sum(m[0].values()) == 1 for m in failing)
                good, toxic = (sum(m[1][i] == 1 for m in gone) for i in (0, 1))
                counts = (len(left), len(gone), len(failing) - len(gone), unique, good, toxic)
                steps.append((part, order, step, *counts))
        rows += [(*row, shapley[row[1][row[2] - 1]]) for row in steps]
    return sorted(rows)


def test_filters_match_their_application_in_every_order(spark):
    long = prose(1, 250)
    texts = [long, long, None, "", "Short ONE", long.upper(), "a " * 300, prose(2, 300) + " #", "", long, "é" * 99]
    langs = ["en", "fr", None, "", "en", "en", "fr", "en", "en", "fr", "de"]
    docs = list(zip(range(len(texts)), texts, langs))
    labels = {0: (1, 0), 1: (1, 1), 4: (0, 1), 7: (1, None), 9: (None, 1)}
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    labelled = spark.createDataFrame(
        [(i, *marks) for i, marks in labels.items()] * 2 + [(None, 1, 1)], "doc_id long, quality int, toxic int"
    )
    counts = filter_audit.count_failures(frame, labelled)
    assert sorted(map(tuple, filter_audit.audit_orders(counts).collect())) == audit_by_hand(docs, labels)
    empty = filter_audit.count_failures(frame.limit(0), labelled)
    assert filter_audit.audit_orders(empty).count() == 0


def test_gains_in_potential_share_out_the_worth():
    worth = filter_audit.removed_by_coalition([0b001, 0b011, 0b110, 0b111, 0], [5, 3, 2, 7, 100], 3)
    potential = filter_audit.potentials(worth)
    assert worth[0b111] == 17 and worth[0b100] == 9
    assert sum(potential[0b111] - potential[0b111 ^ 1 << i] for i in range(3)) == 17


def test_repeated_and_missing_ids_leave_one_original(spark):
    rows = [(1, "same", "en"), (1, "same", "en"), (None, "same", "en"), (None, "other", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = filter_audit.count_failures(docs, labels).collect()
    assert sum(r.docs for r in counts if r.failed & 16) == 2
    assert sum(r.docs for r in counts) == 4


# Phrases ----------------------------------------------------------------------


def collocations_by_hand(docs: list[tuple], min_count: int, best: int) -> list[tuple]:
    counts, n_words = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n_words[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        found = []
        for phrase, a in frequent.items():
            longer = [b for p, b in frequent.items() if len(p) > len(phrase) and phrase in (p[:-1], p[1:])]
            if any(100 * b >= 50 * a for b in longer):
                continue
            cuts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min(
                (10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts)
            )
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, n_words[lang], -score))
    return sorted(rows)


def test_texts_are_gathered_and_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "_SEGMENT", 20)
    monkeypatch.setattr(collocations, "_GATHERED", 100)
    texts = [prose(i, 30).replace("the", "The,  x").encode() for i in range(9)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de", "en"] * 3, "text": texts})
    gathered = [item for some in collocations._texts_by(["lang"], [batch]) for item in some.items()]
    assert len(gathered) > 3
    for lang in ("en", "de"):
        together = b"\n".join(data for key, data in gathered if key == (lang,))
        assert together == b"\n".join(t for t, name in zip(texts, batch["lang"].to_pylist()) if name == lang)
    segments = list(collocations._segments(texts[0]))
    assert len(segments) > 1 and all(s.endswith(b"\n") for s in segments[:-1])
    assert b"".join(segments) == texts[0].lower().replace(b",", b"\n").replace(b"  ", b" ")


def test_phrases_match_a_plain_count(spark):
    long = ". ".join([prose(1, 2000)] * 130)  # over a megabyte
    odd = [None, "", " ", "New  York\tcity, new york", "éa éa éa éa\x0béa", "a\x1cb a\x1cb", "x" * 5000]
    texts = odd * 7 + [prose(i, 60).replace("the of", "The\t of. In") for i in range(80)]
    langs = [None, "en", "und", "", "fr"]
    rows = [(long, "en"), *((text, langs[i % 5] if i % 3 else "en") for i, text in enumerate(texts))]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    counts = collocations.count_phrases(docs, min_count=4)
    found = collocations.rank_collocations(counts, best=30)
    assert sorted(map(tuple, found.collect())) == collocations_by_hand(rows, 4, 30)
    assert collocations.rank_collocations(collocations.count_phrases(docs.limit(0))).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3 * 10**15 + 1
    rows = [("en", "", 10**17), ("en", "a", big + 2), ("en", "b", big + 6), ("en", "a b", big)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, n long")
    found = collocations.rank_collocations(counts).first()
    assert found.score == 10**6 * big * big // ((big + 2) * (big + 6))
