from __future__ import annotations

import pytest

from repoflux.llm.licences import BASE_NOTICES, evaluate, scan_licences, scan_text, to_postfix
from tests.llm.made_up import documents


@pytest.mark.parametrize(
    ("text", "postfix", "freedom"),
    [
        ("MIT", ["mit"], 0.9),
        ("MIT OR GPL-2.0-only */", ["mit", "gpl-2.0-only", "or"], 0.9),
        ("MIT AND (GPL-2.0-only OR Apache-2.0)", ["mit", "gpl-2.0-only", "apache-2.0", "or", "and"], 0.9),
        ("GPL-2.0-or-later WITH Classpath-exception-2.0", ["gpl-2.0-or-later", "classpath-exception-2.0", "with"], 0.7),
        ("MIT and this is prose", ["mit"], 0.9),
        ("(MIT OR", ["mit"], 0.9),
        ("see the manual", [], None),
        ("BSL-1.0", ["bsl-1.0"], 0.1),
        ("(Artistic-2.0 OR MIT)", ["artistic-2.0", "mit", "or"], 0.9),
        ("MIT AND SSPL-1.0.", ["mit", "sspl-1.0", "and"], 0.1),
        ("Ruby OR WTFPL */", ["ruby", "wtfpl", "or"], 0.1),
        ("(GPL-2.0 WITH Linux-syscall-note) OR MIT", ["gpl-2.0", "linux-syscall-note", "with", "mit", "or"], 0.9),
        ("MIT and others", ["mit"], 0.9),
        ("", [], None),
    ],
)
def test_expressions(text, postfix, freedom):
    assert to_postfix(text) == postfix
    assert evaluate(postfix) == freedom


def test_notices_stand_on_whole_words():
    found = scan_text("Under the MIT-License; under the mit licenses. CC BY-NC by nc cc by nc", BASE_NOTICES)
    assert [(n["label"], n["word"]) for n in found["notices"]] == [("mit", 0), ("cc-by-nc", 8), ("cc-by-nc", 13)]
    assert found["n_words"] == 16


def test_every_tag_of_a_line_is_read():
    tag = "SPDX-License-Identifier:"
    found = scan_text(f"// {tag} MIT // {tag} GPL-3.0-only OR {tag} ISC\nAND zlib {tag}\nBSL-1.0", BASE_NOTICES)
    assert found["expressions"] == ["mit", "gpl-3.0-only", "isc"]
    assert found["licences"] == ["gpl-3.0-only", "isc", "mit"]
    assert found["freedom"] == 0.4


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "SPDX-License-Identifier: MIT OR GPL-3.0-only", "é under the mit license"])
    rows = {r.doc_id: r for r in scan_licences(docs).collect()}
    assert [rows[i].n_words for i in range(4)] == [0, 0, 9, 5]
    assert rows[2].licences == ["gpl-3.0-only", "mit"]
    assert rows[3].notices[0].word == 1
    assert rows[0].freedom == 0
    assert scan_licences(docs.limit(0)).count() == 0
