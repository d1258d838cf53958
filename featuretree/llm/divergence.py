"""Quality rules: how far a document's make-up lies from that of its language.

Two histograms describe a document: its characters by class and its words by
the most common words of each language.  The reference of a language is the
mean histogram of all its documents in the corpus.  A document is rejected when
its Jensen-Shannon distance to even the nearest reference is too large, for
either histogram, provided that it is long enough for the histogram to mean
something.  Fixed rules on length and repetition come before that.

Everything is built from SQL functions, so texts never leave the JVM, and each
text is read once: the references and the verdicts both come from the stored
measures.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretree.llm.frames import WORD_BREAK, col, free_name
from featuretree.session import materialize

# The most common words of each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "on"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "del", "se"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "que"),
}
_LISTED = sorted({w for words in COMMON_WORDS.values() for w in words})
_LONGEST = max(map(len, _LISTED))
SYMBOLS = "[#*$%&|<>]"
# Classes of characters besides white space; letters in lower case and all else are the rest.
_CLASSES = (r"\p{Lu}", "[0-9]", r"[.,;:!?'\"()\-]", SYMBOLS)

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "length", "chars", "common")

Reference = Mapping[str, tuple[list[float], list[float]]]


@dataclass(frozen=True)
class Limits:
    """Thresholds of the rules; distances lie between 0 and 1."""

    min_words: int = 50
    max_repeated_percent: int = 50
    char_distance: float = 0.2
    char_min_length: int = 600
    word_distance: float = 0.285
    word_min_words: int = 100


def _repeated_words(places: Column) -> Column:
    """Words covered by the three-word windows that start at the sorted ``places``."""
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(places, start, lambda a, p: F.struct(
        p.alias("last"), (a["n"] + F.least(p - a["last"], F.lit(3))).alias("n")), lambda a: a["n"])


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``measures`` of each whole text; a null text counts as an empty one.

    It holds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words,
    and the histograms ``chars`` and ``common``, whose shares sum to 1 or, for a
    text without words, to 0.  The name gets underscores if ``docs`` has it.
    """
    rest = [col(c) for c in docs.columns]
    row, m = free_name(docs, "_row"), free_name(docs, "measures")
    step = docs.select(F.struct(*rest).alias(row), F.coalesce(col(text), F.lit("")).alias("text"))
    step = step.withColumn("words", F.array_remove(F.split("text", WORD_BREAK), ""))
    step = step.withColumns({
        "windows": F.when(F.size("words") > 3, F.transform(
            F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))),
        "known": F.array_remove(F.transform(
            F.filter("words", lambda w: F.length(w) <= _LONGEST),
            lambda w: F.array_position(F.array(*map(F.lit, _LISTED)), F.lower(w)).cast("int")), 0),
        "lines": F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\f\r"))) > 0),
        "word_chars": F.length(F.array_join("words", "")),
        "length": F.length("text"),
        "classes": F.array(*(F.size(F.split("text", c, -1)) - 1 for c in _CLASSES)),
        "n_words": F.size("words"),
    }).drop("text", "words")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    step = step.withColumn("sorted", F.when(repeats, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("windows")
    places = F.array_sort(F.transform(F.filter("sorted", lambda x, i: (
        (F.get("sorted", i - 1)["h"] == x["h"]) | (F.get("sorted", i + 1)["h"] == x["h"]))), lambda x: x["i"]))
    step = step.withColumn("places", places).drop("sorted")
    classes = [F.col("classes")[i] for i in range(len(_CLASSES))]
    chars = [*classes, F.col("length") - F.col("word_chars"), F.col("word_chars") - sum(classes)]
    known = [F.size("known") - F.size(F.array_remove("known", i + 1)) for i in range(len(_LISTED))]
    known.append(F.col("n_words") - F.size("known"))
    return step.select(f"{row}.*", F.struct(
        F.col("n_words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("classes")[_CLASSES.index(SYMBOLS)].cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeated_words(F.col("places")), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.col("length").alias("length"),
        F.array(*(c / F.greatest("length", F.lit(1)) for c in chars)).alias("chars"),
        F.array(*(k / F.greatest("n_words", F.lit(1)) for k in known)).alias("common"),
    ).alias(m))


def language_references(measured: DataFrame, lang: str = "lang", measures: str = "measures",
                        limits: Limits = Limits()) -> Reference:
    """Mean histograms of each language of :data:`COMMON_WORDS` over all its documents.

    Documents that break the fixed rules don't count.  The result is a few
    hundred numbers however large the corpus is.
    """
    rows = (measured.select(col(lang).alias("lang"), col(measures).alias("m"))
            .where(F.col("lang").isin(*COMMON_WORDS) & ~_breaks_rules(F.col("m"), limits)))
    means = [F.avg(F.col("m")[name][i]).alias(f"{name}{i}") for name, n in
             (("chars", len(_CLASSES) + 2), ("common", len(_LISTED) + 1)) for i in range(n)]
    cut = len(_CLASSES) + 3
    return {r[0]: (list(r[1:cut]), list(r[cut:])) for r in rows.groupBy("lang").agg(*means).collect()}


def _breaks_rules(m: Column, limits: Limits) -> Column:
    return ((m["n_words"] < limits.min_words)
            | (100 * m["n_repeat_words"] > limits.max_repeated_percent * m["n_words"]))


def _nearest(shares: Column, references: list[list[float]]) -> Column:
    """Smallest Jensen-Shannon distance, with logarithms to base 2, to a reference."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    distances = [F.sqrt(F.greatest(F.lit(0.0), F.aggregate(
        F.zip_with(shares, F.array(*map(F.lit, ref)), lambda p, q: part(p, q) + part(q, p)),
        F.lit(0.0), lambda a, x: a + x) / 2)) for ref in references]
    return F.least(*distances) if len(distances) > 1 else distances[0] if distances else F.lit(0.0)


def with_verdict(measured: DataFrame, references: Reference, measures: str = "measures",
                 limits: Limits = Limits(), lang: str = "lang") -> DataFrame:
    """Add to the measures base_failed, char_distance, word_distance and kept.

    A text without words is not kept.  Without any reference only the fixed
    rules decide, and words only count against texts of a language that has one
    or isn't known.
    """
    m, chars, common = col(measures), free_name(measured, "_chars"), free_name(measured, "_common")
    # Columns of their own, so that each distance is worked out once for all its uses.
    near = measured.withColumns({chars: _nearest(m["chars"], [r[0] for r in references.values()]),
                                 common: _nearest(m["common"], [r[1] for r in references.values()])})
    comparable = col(lang).isNull() | col(lang).isin(*references)
    far = (((m["length"] >= limits.char_min_length) & (col(chars) > limits.char_distance))
           | (comparable & (m["n_words"] >= limits.word_min_words) & (col(common) > limits.word_distance)))
    failed = _breaks_rules(m, limits)
    return near.withColumn(measures, F.struct(
        *(m[c].alias(c) for c in _MEASURES), failed.alias("base_failed"), col(chars).alias("char_distance"),
        col(common).alias("word_distance"), (~failed & ~far).alias("kept"))).drop(chars, common)


def keep_typical(docs: DataFrame, text: str = "text", lang: str = "lang",
                 limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with the columns of ``docs``."""
    # Stored without the texts: rows with equal texts share a verdict, so its hash and length lead back to them.
    texts = docs.select(F.xxhash64(col(text)).alias("hash"), F.length(col(text)).alias("chars"), col(lang).alias("lang"), col(text).alias("text"))
    measured = materialize(with_measures(texts).drop("text"), "quality-measures")
    judged = with_verdict(measured, language_references(measured, limits=limits), limits=limits)
    kept = materialize(judged.where(F.col("measures")["kept"]).select("hash", "chars").distinct(), "typical-texts")
    key, chars = free_name(docs, "_hash"), free_name(docs, "_chars")
    keyed = docs.withColumns({key: F.xxhash64(col(text)), chars: F.length(col(text))})
    return keyed.join(kept.toDF(key, chars), [key, chars], "left_semi").select(*(col(c) for c in docs.columns))
