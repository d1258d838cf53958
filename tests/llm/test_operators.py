"""Corpus operators against brute force, round trips and small rows made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featuretree.llm import (compression, divergence, mixing, packing, passages, quantisation, shards, simhash,
                             token_lengths, tokens, warc)

DOC = "doc_id long, text string, lang string, source string, _row string, n_words int"
WORDS = [a + b for a in "bcdfghklmnprstvz" for b in ("ane", "ilo", "um", "ert", "osk", "ai")]


def made_up(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, blanks, repeats, copies, a very long text, and columns with clashing names."""
    texts = [None, "", " \t\n", "one", made_up(1, 120), made_up(1, 120), made_up(2, 60) + " " + made_up(3, 90),
             made_up(4, 30) + " " + made_up(3, 90), made_up(5, 30_000), "ha " * 200, "é ñ ß 漢字 <|endoftext|>\n\n x"]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 3}", "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None)], DOC).repartition(3)


def test_measures_and_verdicts(spark, docs):
    line = "the same line again"
    extra = spark.createDataFrame([(50, f"{line}\n{line}\n\nA#b *c*"), (51, "a b c a b c a")], "doc_id long, text string")
    got = {r.doc_id: r.measures for r in divergence.with_measures(extra).collect()}
    assert [got[50][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [10, 38, 3, 1, 8]
    assert got[51]["n_repeat_words"] == 7
    kept = divergence.keep_typical(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {4, 5, 6, 7, 8}
    assert divergence.keep_typical(docs.limit(0)).count() == 0


def test_fingerprints_link_within_two_bits(spark, docs):
    draw = random.Random(7)
    values = [draw.getrandbits(64) for _ in range(60)]
    for v in values[:40]:
        values.append(v ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4))))
    values += [values[0] ^ 1 << a ^ 1 << b for a, b in combinations(range(12), 2)]
    signed = [v - (1 << 64) if v >> 63 else v for v in dict.fromkeys(values)]
    pairs = {frozenset(p) for p in combinations(signed, 2) if ((p[0] ^ p[1]) % 2 ** 64).bit_count() <= 2}
    prints = spark.createDataFrame([(v,) for v in signed], "fp long")
    assert {frozenset((r.a, r.b)) for r in simhash.fingerprint_links(prints, bucket_rows=10_000).collect()} == pairs

    def groups(links):
        group = {v: v for v in signed}
        for _ in signed:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        return group

    full = simhash.fingerprint_links(prints, bucket_rows=2).collect()  # all buckets count as too full
    assert groups([(r.a, r.b) for r in full]) == groups([tuple(p) for p in pairs])
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found[5] == 4 and found[0] == found[1] == found[2] == 0 and found[8] == 8
    assert simhash.keep_one_of_each(docs).where("doc_id IN (4, 5)").count() == 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_shared_passages_are_found_and_cut_once(spark, docs):
    found = passages.shared_passages(docs)
    ids = {r[0]: r[1] for r in docs.select(passages.document_key(), "doc_id").collect()}
    pairs = {frozenset((ids[r.doc], ids[r.other])) for r in found.collect()}
    assert pairs == {frozenset((4, 5)), frozenset((6, 7))}
    cut = passages.cut_repeats(docs)
    texts = [r.text for r in cut.collect() if r.text]
    assert cut.columns == docs.columns
    assert sum(made_up(3, 90)[20:-20] in t for t in texts) == 1
    assert all(sum(part in t for t in texts) == 1 for part in (made_up(2, 60)[:200], made_up(4, 30)[:90]))
    assert passages.cut_repeats(docs.limit(0)).count() == 0


def test_passages_are_found_around_a_common_notice(spark):
    """Pairs share 50 words each, 40 of them in a notice that many other documents have too; all made up."""
    notice = made_up(2122, 40)  # its smallest hashes lie in the middle, so every key does
    texts = [f"{made_up(100 + i, 70)} {notice} {made_up(200 + i, 70)}" for i in range(40)]
    for i in range(20):
        passage = f"{made_up(300 + i, 5)} {notice} {made_up(400 + i, 5)}"
        texts += [f"{made_up(500 + i, 30 + i)} {passage} {made_up(600 + i, 30)}", f"{made_up(700 + i, 30)} {passage} {made_up(800 + i, 30)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = {r[0]: r[1] for r in docs.select(passages.document_key(), "doc_id").collect()}
    pairs = {frozenset((ids[r.doc], ids[r.other])) for r in passages.shared_passages(docs).collect()}
    assert pairs == {frozenset((i, i + 1)) for i in range(40, 80, 2)}


def test_passages_that_differ_by_a_word_are_found_around_a_common_notice(spark):
    """Pairs share a passage but for one word, most of it in a notice that many other documents have too; all made up."""
    notice = made_up(2122, 40)
    texts = [f"{made_up(100 + i, 70)} {notice} {made_up(200 + i, 70)}" for i in range(40)]
    for i in range(24):
        before, after = made_up(300 + i, 8).split(), made_up(400 + i, 2)
        other = [[*before[:5], "other", *before[6:]], [*before[:5], *before[6:]], [*before[:5], "other", *before[5:]]][i % 3]
        texts += [f"{made_up(500 + i + 200 * k, 30 + i)} {' '.join(part)} {notice} {after} {made_up(600 + i + 200 * k, 30)}"
                  for k, part in enumerate((before, other))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = {r[0]: r[1] for r in docs.select(passages.document_key(), "doc_id").collect()}
    pairs = {frozenset((ids[r.doc], ids[r.other])) for r in passages.shared_passages(docs).collect()}
    assert pairs == {frozenset((i, i + 1)) for i in range(40, 88, 2)}


def test_every_copy_of_a_passage_is_found():
    """The other text has the passage once, as it is or with one word changed."""
    words = made_up(12, 60).split()
    text = " ".join(f"{made_up(30 + i, 80)} {' '.join(words)}" for i in range(4))
    a = passages._shingles(text.encode())
    for middle, spare in ((words[30], 5), ("other", 0)):  # a stretch may have five shingles of its own
        b = passages._shingles(" ".join([*words[:30], middle, *words[31:]]).encode())
        assert passages.similar_stretches(a, b) == [(i - spare, min(i + 56 + spare, len(a))) for i in range(80, 560, 140)]


def test_similar_stretches_allow_one_change_in_fifty_words():
    words = made_up(11, 50).split()
    changed = [*words[:25], "other", *words[26:]]
    twice = [*words[:12], "other", *words[13:36], "other", *words[37:]]
    a, b, c = (passages._shingles(" ".join(w).encode()) for w in (words, changed, twice))
    assert passages.similar_stretches(a, b) == [(0, 46)]
    assert passages.similar_stretches(a, c) == []


def test_compact_windows_cover_every_stretch():
    hashes = np.random.default_rng(3).permutation(200).astype(np.uint64)
    places = set(passages.window_places(hashes, 30))
    assert places == {i + int(hashes[i:i + n].argmin()) for n in range(30, 201) for i in range(201 - n)}


def test_packing_is_optimal_and_whole(spark, docs):
    draw = random.Random(5)
    for _ in range(200):
        capacity = draw.randint(4, 16)
        items = [draw.randint(1, capacity) for _ in range(draw.randint(1, 7))]
        left = Counter(items)
        fixed = packing.fix_dominating(left, capacity)
        bins = fixed + packing.best_fit(+left, capacity)
        packed = Counter()
        for content, n in bins:
            packed.update({length: each * n for length, each in content})
        assert packed == Counter(items)
        assert all(sum(k * e for k, e in c) <= capacity for c, _ in bins)
        assert sum(n for _, n in fixed) + fewest((+left).elements(), capacity) == fewest(items, capacity)
    rows = packing.pack(docs, capacity=64, with_ids=True).collect()
    by_sequence, encode = {}, tokens.encoder(tokens.ranks_file())
    for r in rows:
        assert r.length == len(r.ids) <= 64 and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        assert [o for o, _ in sorted(places)] == [sum(n for o, n in places if o < at) for at, _ in sorted(places)]
    pieces = sorted((r for r in rows if r.doc_id == 8), key=lambda r: r.piece)
    text = docs.where("doc_id = 8").first().text
    assert [i for r in pieces for i in r.ids] == [*encode(text), 0]
    assert packing.pack(docs.limit(0)).count() == 0


def fewest(items, capacity):
    items, best = sorted(items, reverse=True), [99]

    def place(i, rooms):
        if i == len(items):
            best[0] = min(best[0], len(rooms))
        elif len(rooms) < best[0]:
            for room in {r for r in rooms if r >= items[i]}:
                rest = list(rooms)
                rest.remove(room)
                place(i + 1, [*rest, room - items[i]])
            place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best[0]


def test_pairs_that_fill_a_sequence_are_fixed():
    counts = Counter({n: 1 for n in range(21, 41)} | {45: 3, 55: 3, 60: 25})
    fixed = packing.fix_dominating(counts, 100)
    assert (((55, 1), (45, 1)), 3) in fixed and not counts[45] and not counts[55]


def test_ids_equal_those_of_the_vocabulary_file():
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = tokens.marked_encoder(tokens.ranks_file(folder))
    for text in ("", "a  b \n<|endoftext|> c", "<|endoftext|><|endoftext|>", "x <|endoftext| > é漢", made_up(1, 200)):
        assert encode(text) == whole.encode(text, add_special_tokens=False).ids


def test_length_totals_match_counting(spark, docs):
    counts = [r.n_tokens for r in token_lengths.with_token_count(docs).collect()]
    limits = token_lengths.context_limits(token_lengths.length_histogram(docs))
    for limit in (0, 5, 300, 10 ** 6):
        row = token_lengths.answer(limits, limit).first()
        assert row.tokens_kept == sum(min(c, limit) for c in counts)
        assert row.docs_within == sum(c <= limit for c in counts)


def test_limit_below_the_shortest_document(spark):
    lengths = spark.createDataFrame([(5, 2), (9, 1)], "n_tokens long, n_docs long")
    limits = token_lengths.context_limits(lengths)
    (low,), (between,) = (token_lengths.answer(limits, n).collect() for n in (3, 7))
    assert (low.context_limit, low.docs_within, low.tokens_within, low.docs_cut, low.tokens_kept, low.quantile) == (3, 0, 0, 3, 9, 0)
    assert (between.docs_within, between.docs_cut, between.tokens_kept) == (2, 1, 17)


def test_shards_hold_every_row_once(spark, docs, tmp_path):
    shards.write_shards(docs, str(tmp_path / "s"), n_shards=4, bucket_bytes=2000)
    back = shards.read_shards(spark, str(tmp_path / "s"), docs.schema)
    assert back.select("row.*").exceptAll(docs).count() == 0 and back.count() == docs.count()
    for _, rows in [(s, [r.slot for r in back.where(F.col("shard") == s).collect()]) for s in range(4)]:
        assert sorted(rows) == list(range(len(rows)))
    keys = spark.range(3000).select(shards.shard_of(F.col("id"), 4).alias("a"), shards.shard_of(F.col("id"), 5).alias("b"))
    assert keys.where("a != b AND b != 4").count() == 0 and 450 < keys.where("b = 4").count() < 750
    shards.write_shards(docs.limit(0), str(tmp_path / "none"))
    assert shards.read_shards(spark, str(tmp_path / "none"), docs.schema).count() == 0


def test_mixing_reaches_the_weights(spark, docs):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"),
                                      F.when(F.col("id") % 4 > 0, "large").alias("source"), F.lit(1).alias("copy"))
    weights = spark.createDataFrame([("large", 0.5), (None, 0.5)], "source string, weight double")
    mixed = mixing.mix(many, mixing.repetition_rates(mixing.source_sizes(many), weights))
    assert mixed.columns == [*many.columns, "copy_"]
    shares = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 10_000) < 500 for n in shares.values())
    copies = Counter(r["count"] for r in mixed.where("source IS NULL").groupBy("doc_id").count().collect())
    assert abs(copies[2] / 5000 - 2 * np.exp(-2)) < 0.03  # Poisson with mean 2
    assert mixing.mix(docs.limit(0), mixing.source_sizes(docs.limit(0)).selectExpr("source", "1D AS rate")).count() == 0


def test_embeddings_match_brute_force(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(300, 16))
    x[100:200] = x[:100] + draw.normal(size=(100, 16)) * 0.35
    x[200:230] = x[0]
    bad = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 2, [1.0] * 3, [1.0, 1.0, 0.9]]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *bad])]
    got = {r.vec_id: r for r in quantisation.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), list_rows=64).collect()}
    u = x.astype(np.float32).astype(float)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    assert [got[i].n_links for i in range(300)] == (near.sum(1) - 1).tolist()
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(300, 305))
    assert all((got[i].n_links, got[i].component_id) == (1, 305) for i in (305, 306))  # a rare length


def test_archives_round_trip(spark, tmp_path):
    htmls = [None, "", "<p>a</p>", "<p>a</p>", "x\r\n\r\nWARC/1.1\r\n\r\n é", "<p>a</p>"]
    rows = [(i, None if i == 2 else f"http://h/{i} \n", h) for i, h in enumerate(htmls)] + [(5, "http://h/5", "<p>a</p>")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    found = warc.captures(warc.read_archives(spark, str(tmp_path / "w"))).collect()
    assert len(found) == 7 and all(len(r.requests) == len(r.metadata) == 1 for r in found)
    kinds = sorted((int(r.metadata[0].fields["page-id"]), r.response.type) for r in found)
    assert kinds == [(0, "revisit"), (1, "response"), (2, "revisit"), (3, "revisit"), (4, "response"), (5, "response"), (5, "revisit")]
    for r in found:
        payload = (htmls[int(r.metadata[0].fields["page-id"])] or "").encode()
        assert r.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.response.type == "revisit" or bytes(r.response.payload) == payload


def test_foreign_archives_keep_all_records(spark, tmp_path):
    """An archive made up for the test: one gzip member for each record, several requests, and none for the last capture."""
    def record(name, kind, block=b"", beside=None):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", f"Content-Length: {len(block)}"]
        lines += [f"WARC-Concurrent-To: {beside}"] * bool(beside)
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    records = [record("<info>", "warcinfo"), record("<a>", "response", b"WARC/1.0\r\n\n"), record("<r2>", "request", b"2", "<a>"),
               record("<r1>", "request", b"1", "<a>"), record("<m>", "metadata", b"m", "<a>"), record("<b>", "response")]
    for name, data in (("members.gz", b"".join(map(gzip.compress, records))), ("plain", b"".join(records))):
        (tmp_path / name).write_bytes(data)
        found = {r.response.record_id: r for r in warc.captures(warc.read_archives(spark, str(tmp_path / name))).collect()}
        assert [r.record_id for r in found["<a>"].requests] == ["<r1>", "<r2>"] and len(found["<a>"].metadata) == 1
        assert bytes(found["<a>"].response.payload) == b"WARC/1.0\r\n\n"
        assert found["<b>"].requests is None and found["<b>"].metadata is None
    for cut in (-6, -40):
        with pytest.raises(ValueError, match="ends within"):
            list(warc._records(warc._opened(record("<c>", "response", b"some text")[:cut])))


def test_classifier_on_held_out_texts(spark, docs):
    rows = [(made_up(i, 80), 1) for i in range(150)] + [("$$ ".join(made_up(i, 60).upper().split()), 0) for i in range(150, 300)]
    model = compression.fit(spark.createDataFrame(rows, "text string, label int"))
    new = spark.createDataFrame([(made_up(900, 70), 1), ("$$ ".join(made_up(901, 70).upper().split()), 0)], "text string, label int")
    assert all((r.score >= 0.5) == r.label for r in compression.with_score(new, model).collect())
    assert all(0 <= r.score <= 1 for r in compression.with_score(docs, model).collect())
    empty = compression.fit(new.limit(0))
    assert {r.score for r in compression.with_score(docs, empty).collect()} == {0.5}
