"""Token alignment against comparing every token with every other."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from featuretree.llm import alignment, queries, tokens

TEXTS = ["The cat sat on the mat.", "Größere Wörter überall", "a  b\tc\n\nd ", None, "", " ", "x", "日本語 text 😀",
         "a▁b", "<s> <|endoftext|> <0x41>", "The cat sat on the mat.", "naïve café " * 40]


def spans(vocabulary, text):
    at, found = 0, []
    for i in vocabulary.encode(text):
        found.append((at, at + len(vocabulary.entries[i]), i))
        at = found[-1][1]
    return found


def brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    va = alignment.byte_vocabulary(tokens.ranks_file(folder))
    vb = alignment.piece_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    found = []
    for text in texts:
        a, b = (spans(v, text) if text else [] for v in (va, vb))
        if b"".join(vb.entries[x[2]] for x in b) != b" " + (text or "").encode():
            a, b = [], []
        links = Counter((x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1])
        cuts = sorted({x[1] for x in a} & {x[1] for x in b})
        groups = ";".join("|".join(",".join(str(x[2]) for x in side if low < x[1] <= high) for side in (a, b))
                          for low, high in zip([0, *cuts], cuts, strict=False))
        found.append((len(a), len(b), len(cuts), links, groups))
    counts = Counter(pair for f in found for pair in f[3])
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(n_a, n_b, n_groups, sum(links.values()),
             sum(n for pair, n in links.items() if counts[pair] == best[pair[0]]),
             sum(n * counts[pair] for pair, n in links.items()),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for n_a, n_b, n_groups, links, groups in found]


def test_alignment_equals_brute_force(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string, n_a int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.aligned_tokens(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == brute_force(TEXTS)


def test_counts_in_slices_equal_counts_at_once(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    found = alignment.align(docs).cache()
    counts = alignment.pair_counts(found)
    whole, sliced = (alignment.with_link_counts(found, counts, n).select("doc_id", "n_best", "count_sum").collect()
                     for n in (1 << 20, 7))
    assert sorted(whole) == sorted(sliced)


def test_empty_table_gives_no_rows(spark):
    found = alignment.align(spark.createDataFrame([], "doc_id long, text string"))
    assert alignment.with_link_counts(found, alignment.pair_counts(found)).count() == 0


@pytest.mark.parametrize("run", [1, 3, 512])
def test_galloping_finds_the_first_place_not_below(run):
    rng = np.random.default_rng(run)
    for _ in range(50):
        wanted, ends = (np.append(np.sort(rng.choice(999, rng.integers(0, 200), replace=False)), 1000) for _ in range(2))
        assert (alignment.gallop(wanted, ends, run) == np.searchsorted(ends, wanted)).all()
