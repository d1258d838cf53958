"""Licence notices in texts, found by letting runs of words vote for where a notice starts.

Every three words in a row of a text are looked up among those of all known
notices.  A hit says where the whole notice would start if it stood there
unchanged: its diagonal.  Hits of a true copy share one diagonal, or lie on
neighbouring ones where words were added or left out, so diagonals a few words
apart are counted together.  A notice is found where enough of its words are
covered, word for word.

The notices are an argument of the caller and go to every task; texts are read
once, and only hits and one row for each text are shuffled.  All of it is built
from SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuretree.llm.frames import col

# Label and words of short phrases that stand for a licence only when complete.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# The same for licences beyond the usual three.
MORE_PHRASES = (
    ("gpl", "gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("mpl-2", "mozilla public license version 2"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
)
# Label and text of the notices that licences ask to be kept with a work.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files, to deal in the Software without restriction, including without"
            " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"
            " of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the"
                 " License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
            " that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
            " General Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the"
              " MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/"),
)
GRAM = 3
# Words by which a notice may shift where some were added or left out.
DRIFT = 5
MIN_SHARE = 0.8
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Runs of digits, letters and all beyond ASCII; A to Z in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN_WORDS), "")


def _grams(df: DataFrame, at: str, gram: str) -> DataFrame:
    """A row for each word of ``words`` with its place and, in ``gram``, it and the next two; one for no words."""
    following = (F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(1))) for i in range(GRAM))
    return df.select("*", F.posexplode_outer(F.arrays_zip(*(f.alias(f"w{i}") for i, f in enumerate(following)))).alias(at, gram))


def _templates(df: DataFrame, phrases: Sequence[tuple[str, str]], more: Sequence[tuple[str, str]],
               notices: Sequence[tuple[str, str]]) -> DataFrame:
    rows = [(i, label, text, kind) for i, (label, text, kind) in enumerate(
        (label, text, kind) for kind, group in (("phrase", phrases), ("more", more), ("notice", notices))
        for label, text in group)]
    listed = df.sparkSession.createDataFrame(rows, "template int, label string, text string, kind string")
    listed = listed.withColumn("words", _words(F.col("text")))
    return _grams(listed, "place", "known").where(F.col("place") <= F.size("words") - GRAM).select(
        "template", "label", "kind", F.size("words").alias("length"), "place", "known",
        F.xxhash64("known").alias("hash"))


def notice_places(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: Sequence[tuple[str, str]] = PHRASES,
                  more: Sequence[tuple[str, str]] = MORE_PHRASES, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """Where notices may stand: ``(row, doc_id, n_words, label, kind, start, first_word, last_word, share)``.

    ``kind`` is phrase or more for the short ones, of at least three words each,
    and notice for the rest.  ``share`` is the part of the notice's words found
    near the place ``start``, from ``first_word`` to ``last_word``.  ``row``
    numbers the rows of ``docs``.  A row without any place comes once with
    nulls, so each is there; a null text counts as empty.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), col(doc_id).alias("doc_id"),
                       _words(col(text)).alias("words"))
    grams = _grams(rows.withColumn("n_words", F.size("words").cast("long")), "at", "gram").select(
        "row", "doc_id", "n_words", "at", "gram", F.xxhash64("gram").alias("hash"))
    known = F.broadcast(_templates(docs, phrases, more, notices))  # as long as the arguments
    hits = grams.join(known, "hash", "left").where(F.col("template").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
    # Equal hashes may still come from other words, which have no vote.
    vote = F.when(F.col("gram") == F.col("known"), F.col("place"))
    own = ["row", "doc_id", "n_words", "template", "label", "kind", "length"]
    diagonals = hits.repartition("row").groupBy(*own, (F.col("at") - F.col("place")).alias("start")).agg(
        F.collect_set(vote).alias("votes"))
    near = Window.partitionBy("row", "template").orderBy("start").rangeBetween(
        -DRIFT, DRIFT)
    spread = F.transform("votes", lambda p: p + F.col("start"))
    merged = diagonals.withColumns({
        "together": F.when(F.col("kind") == "notice", F.array_distinct(F.flatten(F.collect_list("votes").over(near))))
        .otherwise(F.col("votes")),
        "first_word": F.when(F.col("kind") == "notice", F.min(F.array_min(spread)).over(near)).otherwise(F.col("start")),
        "last_word": F.when(F.col("kind") == "notice", F.max(F.array_max(spread)).over(near) + GRAM - 1)
        .otherwise(F.col("start") + F.col("length") - 1)})
    covered = F.size(F.array_distinct(F.flatten(F.transform("together", lambda p: F.sequence(p, p + GRAM - 1)))))
    return merged.select("row", "doc_id", "n_words", "template", "label", "kind", "start", "first_word", "last_word",
                         (covered / F.col("length")).alias("share"))


def _found() -> Column:
    return F.when(F.col("kind") == "notice", F.col("share") >= MIN_SHARE).otherwise(F.col("share") == 1)


def notice_spans(places: DataFrame) -> DataFrame:
    """``(doc_id, label, first_word, last_word, share)`` of every notice that is there, from :func:`notice_places`."""
    near = Window.partitionBy("row", "template").orderBy("start").rangeBetween(-DRIFT, DRIFT)
    best = F.max(F.struct("share", (-F.col("start")).alias("start"))).over(near)
    here = (F.col("kind") != "notice") | (best["start"] == -F.col("start"))
    return places.where(_found()).withColumn("_here", here).where("_here").select(
        "doc_id", "label", "first_word", "last_word", "share")


def document_licenses(places: DataFrame) -> DataFrame:
    """One row for each document of :func:`notice_places`, with the labels of its phrases and of all its notices.

    ``n_phrases`` counts the places of phrases, ``first_phrase`` and
    ``last_phrase`` are the first word of the first and of the last, and
    ``score`` is the largest share of any notice or phrase that stands together.
    """
    phrase = _found() & (F.col("kind") == "phrase")

    def labels(those: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(those, F.col("label")))), ",")

    return places.groupBy("row", "doc_id", "n_words").agg(
        F.count_if(phrase).alias("n_phrases"), F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_phrase"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_phrase"), labels(phrase).alias("phrase_labels"),
        labels(_found()).alias("labels"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row")
