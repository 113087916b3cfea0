from __future__ import annotations

import random
import re
from collections import Counter

from repoflux.llm.quality import judge_quality, keep_good_texts
from tests.llm.made_up import documents, prose

TEXTS = [
    None,
    "",
    " \n\t ",
    prose(1, 400),
    prose(2, 60),
    "short text",
    " ".join(f"{w}$$$" for w in prose(3, 100).split()),
    " ".join(["one two three four"] * 40),
    "a b c\n\na b c\n \na b c\n#$|",
    "1234 5678 90 " * 40,
]


def test_counts_match_brute_force(spark):
    for row in judge_quality(documents(spark, TEXTS)).collect():
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^ \t-\r]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {
            at
            for i in range(len(words) - 2)
            if windows[tuple(words[i : i + 3])] > 1
            for at in (i, i + 1, i + 2)
        }
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)


def test_keeps_prose_and_drops_symbols_repeats_and_numbers(spark):
    docs = documents(spark, TEXTS)
    kept = keep_good_texts(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 4}
    assert keep_good_texts(docs.limit(0)).count() == 0


def test_drops_short_menus_and_keeps_short_prose(spark):
    dice = random.Random(5)
    names = ["".join(dice.choices("etaoinshrdlu", k=dice.randint(4, 9))) for _ in range(100)]
    menus = [" | ".join(names[:n]) for n in (26, 40, 60, 100)]
    lists = [" ".join(names[:n]) for n in (60, 100)]  # words of no running text
    texts = [prose(seed, n) for seed, n in enumerate((50, 60, 80, 120, 199))]
    judged = judge_quality(documents(spark, menus + lists + texts)).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in judged)
    assert [r.kept for r in judged] == [False] * 6 + [True] * 5


def test_no_python_in_the_plan(spark):
    plan = judge_quality(documents(spark, TEXTS))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
