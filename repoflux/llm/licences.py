"""Find licence notices and licence expressions in texts.

One Aho-Corasick automaton holds all notice phrases and the identifier tag, so a
text is read once however many phrases there are. Expressions after a tag, such as
``(MIT OR GPL-2.0-only) AND BSD-3-Clause``, are parsed with a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a notice -> label. These decide the base labels.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices that people write in prose.
MORE_NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
#: The tag in a text as written, with the same word limits as in its folded form.
_GAP = r"[\x00-/:-@\[-`{-\x7f]"
_TAG = re.compile(
    rf"(?:(?<={_GAP})|^)spdx{_GAP}+license{_GAP}+identifier(?={_GAP}|$)[ \t]*:?[ \t]*", re.I | re.A
)

#: Licence family (start of its identifier) -> how freely works under it may be reused.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "0bsd": 1.0,
    "mit": 0.9, "apache": 0.9, "bsd": 0.9, "isc": 0.9, "zlib": 0.9,
    "cc-by-sa": 0.5, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "cc-by": 0.8,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.6, "gpl": 0.4, "agpl": 0.3,
    "licenseref": 0.1, "proprietary": 0.0,
}
#: Freedom of identifiers of no family above: their terms have yet to be read.
UNKNOWN_FREEDOM = 0.1
_BINDS = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?|[()]|\S")
#: Words that are hardly prose: with a digit, two capitals, or a capital and a hyphen.
_IDENTIFIER = re.compile(r"(?=.*[A-Za-z])(?:.*[0-9]|.*[A-Z].*[A-Z]|(?=.*[A-Z]).*-)")

# Bytes of a word stay (A-Z lower-cased, non-ASCII as is), all others become spaces.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)


def freedom(licence: str) -> float | None:
    """Freedom of a licence identifier by its longest known family; None if unknown."""
    families = [f for f in FREEDOM if licence == f or re.match(re.escape(f) + r"[-.+\d]", licence)]
    return FREEDOM[max(families, key=len)] if families else None


def _is_identifier(word: str, before: str, after: str) -> bool:
    """Whether ``word`` names a licence or an exception, between the words around it.

    A plain word, such as ``Ruby`` or ``curl``, does if it comes first or after an operator
    in capitals, and no other word follows it.
    """
    if freedom(word.lower()) is not None or _IDENTIFIER.match(word):
        return True
    ends = not after[:1].isalnum() or after in ("AND", "OR", "WITH")
    return word[:1].isalpha() and word.isascii() and not before.islower() and ends


def to_postfix(text: str) -> list[str]:
    """The licence expression that ``text`` starts with, operators after their operands.

    Any word shaped like an identifier is taken as one, whether its licence is known or not.
    Reading stops at the first token that cannot continue the expression, so prose
    after it does no harm. Brackets left open are closed; an operator without a
    right side is dropped.
    """
    output: list[str] = []
    waiting: list[str] = []
    want_operand = True
    words = _TOKEN.findall(text)
    for before, word, after in zip(["", *words], words, [*words[1:], ""]):
        token = word.lower()
        if want_operand and token == "(" and waiting[-1:] != ["with"]:
            waiting.append(token)
        elif want_operand:
            if token in _BINDS or not _is_identifier(word, before, after):
                break
            output.append(token)
            want_operand = False
        elif token in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[token]:
                output.append(waiting.pop())
            waiting.append(token)
            want_operand = True
        elif token == ")" and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                output.append(operator)
        else:
            break
    while want_operand and waiting:  # the last operator or bracket has nothing after it
        if waiting.pop() != "(":
            break
    return output + [operator for operator in reversed(waiting) if operator != "("]


def evaluate(postfix: list[str]) -> float | None:
    """Freedom under an expression: the freer side of OR, the stricter side of AND.

    An exception (WITH) relaxes a licence halfway to full freedom.
    """
    stack: list[float] = []
    for token in postfix:
        if token == "or":
            stack.append(max(stack.pop(), stack.pop()))
        elif token == "and":
            stack.append(min(stack.pop(), stack.pop()))
        elif token == "with":
            stack.pop()
            stack.append((stack.pop() + 1) / 2)
        else:
            grade = freedom(token)
            stack.append(UNKNOWN_FREEDOM if grade is None else grade)
    return stack[0] if stack else None


def _licences(postfix: list[str]) -> set[str]:
    """The identifiers in an expression, without its exceptions."""
    following = [*postfix[1:], ""]
    return {t for t, after in zip(postfix, following) if t not in _BINDS and after != "with"}


def _after_tags(text: str) -> Iterator[str]:
    """What follows each identifier tag, up to the next tag or the end of the line."""
    tags = list(_TAG.finditer(text))
    for tag, end in zip(tags, [*(t.start() for t in tags[1:]), len(text)]):
        yield re.split(r"[\r\n]", text[tag.end() : end], maxsplit=1)[0]


@lru_cache(maxsize=8)
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        spaced = f" {phrase} ".encode().decode("latin-1")
        automaton.add_word(spaced, (phrase, len(spaced)))
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None, notices: Mapping[str, str]) -> dict:
    """Words, notices (phrase, label, first word) and expressions of one text."""
    words = (text or "").encode("utf-8").translate(_FOLD).split()
    spaced = (b" " + b" ".join(words) + b" ").decode("latin-1")
    found, tagged, at, word = [], False, 0, 0
    for end, (phrase, length) in sorted(
        _automaton((*notices, TAG)).iter(spaced), key=lambda hit: hit[0] - hit[1][1]
    ):
        start = end - length + 1
        word += spaced.count(" ", at, start)
        at = start
        if phrase == TAG:
            tagged = True
        else:
            found.append({"phrase": phrase, "label": notices[phrase], "word": word})
    expressions = [to_postfix(rest) for rest in _after_tags(text)] if tagged else []
    grades = [freedom(hit["label"]) for hit in found] + [evaluate(e) for e in expressions]
    return {
        "n_words": len(words),
        "notices": found,
        "expressions": [" ".join(e) for e in expressions if e],
        "licences": sorted(
            {hit["label"] for hit in found}
            | {licence for e in expressions for licence in _licences(e)}
        ),
        "freedom": min((g for g in grades if g is not None), default=0.0),
    }


_FOUND = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]))
_SCANNED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("notices", _FOUND),
        ("expressions", pa.list_(pa.string())),
        ("licences", pa.list_(pa.string())),
        ("freedom", pa.float64()),
    ]
)


def scan_licences(
    docs: DataFrame,
    notices: Mapping[str, str] = BASE_NOTICES | MORE_NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs`` with its licence notices, expressions and freedom.

    ``notices`` lists each phrase found with its label and the number of its first
    word; ``expressions`` are in postfix order; ``licences`` are all distinct labels
    and identifiers, sorted; ``freedom`` is that of the strictest finding, 0 without
    any, as a text without a licence grants nothing. A null text counts as empty;
    repeated rows give repeated results; an empty table gives an empty result.
    """
    notices = dict(notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"doc_id": doc_id, **scan_text(text, notices)}
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=_SCANNED)

    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    ).mapInArrow(
        scan,
        "doc_id long, n_words long, notices array<struct<phrase string, label string, word long>>, "
        "expressions array<string>, licences array<string>, freedom double",
    )
