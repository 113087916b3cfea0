"""Quality rules: simple counts, and how far a text is from ordinary prose of its language.

A text's shares of character classes and of common words are compared with those of
ordinary prose by Jensen-Shannon distance. Symbol soup, tables of numbers, shouting and
word salads lie far away; prose in the language, whatever its topic, lies close.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from math import ceil, log, log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares of lower-case and non-ASCII letters, capitals, digits, punctuation, symbols and
#: white space in ordinary prose written in the Latin alphabet.
PROSE_CLASSES = (0.770, 0.030, 0.005, 0.030, 0.005, 0.160)
#: The same where ordinary prose is furthest from that: speech written down as letters and
#: spaces alone, scripts without capitals, and reports full of names and numbers.
PROSE_EXTREMES = (
    (0.830, 0.000, 0.000, 0.000, 0.000, 0.170),
    (0.815, 0.000, 0.000, 0.020, 0.000, 0.165),
    (0.700, 0.050, 0.050, 0.050, 0.000, 0.150),
)

#: Shares of the most common words among all words of running text, by language.
COMMON_WORDS = {
    "en": {"the": 0.055, "of": 0.029, "and": 0.024, "to": 0.020, "a": 0.018, "in": 0.016,
           "is": 0.010, "that": 0.009, "it": 0.008, "for": 0.008},
    "de": {"der": 0.040, "die": 0.030, "und": 0.024, "in": 0.017, "den": 0.012, "von": 0.010,
           "zu": 0.009, "das": 0.009, "sich": 0.007, "mit": 0.007},
    "fr": {"de": 0.052, "la": 0.028, "le": 0.022, "et": 0.019, "les": 0.016, "en": 0.011,
           "des": 0.011, "un": 0.009, "du": 0.009, "une": 0.007},
    "es": {"de": 0.055, "la": 0.031, "que": 0.024, "el": 0.021, "en": 0.020, "y": 0.018,
           "los": 0.012, "las": 0.009, "se": 0.009, "del": 0.008},
}

MIN_WORDS = 50
#: Largest distance of a long text's common words, passages quoted in other languages included.
MAX_COMMON_DISTANCE = 0.25
#: Distance that topic and style alone may cause; chance adds to it in short texts.
STYLE_COMMON_DISTANCE = 0.15
#: Share of ordinary texts that may be further away by chance.
CHANCE = 0.001
#: What chance adds to the squared distance of a text, times its words: the chi-squared
#: value passed with that chance (10 and 5 degrees of freedom) over 8 ln 2. A word counts as
#: one draw from the common words and as six from the character classes.
_COMMON_NOISE = 29.59 / (8 * log(2))
_CLASS_NOISE = 20.52 / (8 * log(2)) / 6

_SPACE = r"[ \t\n\x0B\f\r]+"


def _distance(shares: Iterable[float], reference: Iterable[float]) -> float:
    """``jensen_shannon_distance`` of plain numbers."""

    def half(p: float, q: float) -> float:
        return p * log2(2 * p / (p + q)) if p > 0 else 0.0

    return sqrt(sum(half(p, q) + half(q, p) for p, q in zip(shares, reference)) / 2)


MAX_CLASS_DISTANCE = max(_distance(extreme, PROSE_CLASSES) for extreme in PROSE_EXTREMES)


def _limit(for_long_texts: float, noise: float) -> Column:
    """Largest distance of ordinary prose with ``n_words``: the shorter, the more by chance."""
    return F.sqrt(F.lit(for_long_texts**2) + noise / F.greatest("n_words", F.lit(1)))


def jensen_shannon_distance(shares: Column, reference: tuple[float, ...]) -> Column:
    """Square root of the Jensen-Shannon divergence in bits: 0 if equal, 1 if disjoint."""

    def half(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    expected = F.array(*map(F.lit, reference))
    terms = F.zip_with(shares, expected, lambda p, q: (half(p, q) + half(q, p)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def _repeated_window_words() -> Column:
    """Words that lie in a 3-word window found twice or more, from sorted ``windows``."""
    window = F.col("windows")
    repeated = F.filter(
        window,
        lambda w, i: (w["hash"] == F.get(window, i - 1)["hash"])
        | (w["hash"] == F.get(window, i + 1)["hash"]),
    )
    covered = F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
    return F.size(F.array_distinct(covered)).cast("long")


def _common_word_distance(references: Mapping[str, Mapping[str, float]]) -> Column:
    """Distance of the common-word shares from those of the text's language, else null.

    ``spaced`` has two spaces between words, so that each word has its own pair and
    removing `` word `` shortens the text once per occurrence.
    """

    def distance(common: Mapping[str, float]) -> Column:
        text = F.col("spaced")
        shares = [
            (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(f" {word} "), F.lit(""))))
            / (len(word.encode()) + 2)
            / F.col("n_words")
            for word in common
        ]
        rest = F.greatest(1 - reduce(lambda a, b: a + b, shares), F.lit(0.0))
        return jensen_shannon_distance(
            F.array(*shares, rest), (*common.values(), 1 - sum(common.values()))
        )

    by_language = F.lit(None).cast("double")
    for language, common in references.items():
        by_language = F.when(F.col("lang") == language, distance(common)).otherwise(by_language)
    return F.when(F.col("n_words") >= MIN_WORDS, by_language)


def _common_word_limit(references: Mapping[str, Mapping[str, float]]) -> Column:
    """Largest common-word distance of ordinary prose with ``n_words`` in the text's language.

    It stays below the distance of a text without any common word, once prose of that
    length all but surely has some.
    """
    chance = F.greatest(F.lit(MAX_COMMON_DISTANCE), _limit(STYLE_COMMON_DISTANCE, _COMMON_NOISE))
    limit = chance
    for language, common in references.items():
        rest = 1 - sum(common.values())
        none = _distance((*(0.0 for _ in common), 1.0), (*common.values(), rest))
        enough = ceil(log(CHANCE) / log(rest)) if 0 < rest < 1 else MIN_WORDS
        here = (F.col("lang") == language) & (F.col("n_words") >= enough)
        limit = F.when(here, F.least(chance, F.lit(0.95 * none))).otherwise(limit)
    return limit


def _judged(
    docs: DataFrame,
    references: Mapping[str, Mapping[str, float]],
    id_col: str,
    text_col: str,
    lang_col: str,
) -> DataFrame:
    """The columns of ``judge_quality`` and ``row``, the whole row judged."""
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.col(lang_col).alias("lang"),
        F.struct(*(docs[name] for name in docs.columns)).alias("row"),
    )
    rows = rows.withColumn("words", F.array_remove(F.split("text", _SPACE), ""))
    rows = rows.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.array_join("words", "").alias("packed"),
        F.lower(F.concat(F.lit(" "), F.array_join("words", "  "), F.lit(" "))).alias("spaced"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]")).alias("lines"),
    )
    word = F.col("words")
    places = F.when(F.size(word) >= 3, F.sequence(F.lit(0), F.size(word) - 3))
    rows = rows.withColumn(
        "windows",
        F.sort_array(
            F.transform(
                F.coalesce(places, F.array().cast("array<int>")),
                lambda i: F.struct(
                    F.xxhash64(F.get(word, i), F.get(word, i + 1), F.get(word, i + 2)).alias("hash"),
                    i.alias("at"),
                ),
            )
        ),
    )
    # Each step removes one class from what the steps before have left.
    rows = rows.withColumn("no_lower", F.regexp_replace("packed", r"[a-z\x{80}-\x{10FFFF}]+", ""))
    rows = rows.withColumn("no_letters", F.regexp_replace("no_lower", "[A-Z]+", ""))
    rows = rows.withColumn("no_digits", F.regexp_replace("no_letters", "[0-9]+", ""))
    rows = rows.withColumn("symbols", F.regexp_replace("no_digits", r"""[.,;:!?'"()-]+""", ""))
    length = F.length
    counts = (
        length("packed") - length("no_lower"),
        length("no_lower") - length("no_letters"),
        length("no_letters") - length("no_digits"),
        length("no_digits") - length("symbols"),
        length("symbols"),
        length("text") - length("packed"),
    )
    rows = rows.select(
        "row",
        "doc_id",
        "n_words",
        length("packed").cast("long").alias("word_chars"),
        length(F.regexp_replace("symbols", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_window_words().alias("n_repeat_words"),
        F.when(
            F.col("n_words") >= MIN_WORDS,
            jensen_shannon_distance(
                F.transform(F.array(*counts), lambda n: n / length("text")), PROSE_CLASSES
            ),
        ).alias("class_distance"),
        _common_word_distance(references).alias("common_word_distance"),
        _common_word_limit(references).alias("common_word_limit"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    )
    close = (F.coalesce("class_distance", F.lit(0.0)) <= _limit(MAX_CLASS_DISTANCE, _CLASS_NOISE)) & (
        F.coalesce("common_word_distance", F.lit(0.0)) <= F.col("common_word_limit")
    )
    rows = rows.withColumn("close", close).drop("common_word_limit")
    return rows.select("*", failed.alias("base_failed"), (~failed & F.col("close")).alias("kept")).drop("close")


def judge_quality(
    docs: DataFrame,
    references: Mapping[str, Mapping[str, float]] = COMMON_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """One row per row of ``docs`` with its counts, distances and whether to keep it.

    A text fails the base rules with under 50 words, or if more than half of its
    words lie in repeated 3-word windows. It fails the distances if its characters
    are unlike prose, or if its common words are unlike those of its language. Both
    limits are wider for short texts, whose shares vary more by chance. Languages without a reference are judged by characters alone.
    A null text has no words and fails. Windows are compared by 64-bit hash within a
    text. Everything is computed within the row: no shuffle, no Python.
    """
    return _judged(docs, references, id_col, text_col, lang_col).drop("row")


def keep_good_texts(
    docs: DataFrame,
    references: Mapping[str, Mapping[str, float]] = COMMON_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    judged = _judged(docs, references, id_col, text_col, lang_col)
    # A filter does not move below a row number, so each step is computed once a row.
    numbered = judged.select("row", "kept", F.monotonically_increasing_id().alias("number"))
    return numbered.where("kept AND number >= 0").select("row.*")
