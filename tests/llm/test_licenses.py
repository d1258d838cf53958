"""Licence scan against a word-by-word search, and with changed notices."""

from __future__ import annotations

import re

from featuretree.llm import licenses, queries

MIT = licenses.NOTICES[0][1]
# Texts made up for the test.
TEXTS = [
    "Released under the MIT License.", "x Under, the-mit license! UNDER THE MIT LICENSE", "under the mit", None, "", "cc by", "CC BY-NC 4.0",
    "Apache License, Version 2.0. " * 3 + "cc by nc", "under the\nmit\tlicensé", "Apache License Version 22", "cc by nc by nc cc by nc",
    "Licensed under the GNU General Public License, version 3.", "İ under the mit license ſ", "word " * 5000 + "under the mit license",
    "Released under the MIT License.",
]


def words(text):
    lower = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text):
    own, hits = words(text), []
    for label, phrase in licenses.PHRASES:
        wanted = phrase.split()
        hits += [(i, label) for i in range(len(own)) if own[i:i + len(wanted)] == wanted]
    starts = [i for i, _ in hits]
    return len(own), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in hits}))


def test_phrases_equal_a_word_by_word_search(spark, tmp_path):
    # Columns named like those the scan adds.
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, words int, label string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.license_labels(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found] == [*map(brute_force, TEXTS)]
    assert all({*r.base_labels.split(",")} <= {*r.labels.split(",")} or not r.base_labels for r in found)
    assert found[11].labels == "gpl" and found[2].labels == "" and found[2].score == 0.75 and found[3].score == 0


def spans(spark, text):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    return [tuple(r) for r in licenses.notice_spans(licenses.notice_places(docs)).orderBy("first_word").collect()]


def test_notices_are_found_with_some_words_changed(spark):
    n = len(words(MIT))
    assert spans(spark, f"a b {MIT} c {MIT}") == [(1, "mit", 2, n + 1, 1.0), (1, "mit", n + 3, 2 * n + 2, 1.0)]
    changed = MIT.replace("free of charge", "wholly free of any charge").replace("publish, ", "").replace("without limitation", "with limits")
    (found,) = spans(spark, changed)
    assert found[1] == "mit" and 0.8 <= found[4] < 1
    assert not spans(spark, " ".join(words(MIT)[:n // 2]))
    assert not spans(spark, " ".join(reversed(words(MIT))))


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.document_licenses(licenses.notice_places(docs)).count() == 0
