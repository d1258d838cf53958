"""A text classifier that compresses each text with two dictionaries.

One dictionary is trained on good texts and one on bad texts.  A text shrinks
more with the dictionary that resembles it, so the difference of the two sizes,
divided by the text's length, tells the classes apart; texts that hardly need
either dictionary, such as one word over and over, come out near zero.  A
logistic curve turns the difference into the chance that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretree.llm.frames import col

# Texts are compressed in blocks, so that what a text says itself doesn't replace the dictionary.
BLOCK_BYTES = 2048
LEVEL = 3


@dataclass(frozen=True)
class Model:
    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def with_difference(docs: DataFrame, model: Model, out: str, text: str = "text") -> DataFrame:
    """Add how many bytes per byte of text the good dictionary saves over the bad one."""
    @F.arrow_udf("double")
    def difference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        good, bad = _compressor(model.good), _compressor(model.bad)
        for batch in batches:
            found = []
            for value in batch.cast(pa.binary()):
                data = value.as_py() or b""
                blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
                saved = sum(len(bad.compress(b)) - len(good.compress(b)) for b in blocks)
                found.append(saved / (len(data) + 1))
            yield pa.array(found, pa.float64())

    return docs.withColumn(out, difference(col(text)))


def with_score(docs: DataFrame, model: Model, out: str = "score", text: str = "text") -> DataFrame:
    """Add the chance from 0 to 1 that each whole text is good; null and empty texts have one too."""
    chance = 1 / (1 + F.exp(-(F.lit(model.slope) * col(out) + F.lit(model.intercept))))
    return with_difference(docs, model, out, text).withColumn(out, chance)


def sample_labels(labels: DataFrame, key: str, label: str, rows_per_class: int = 4000) -> DataFrame:
    """``(key, label)`` of at most ``rows_per_class`` rows labelled 1 and as many labelled 0, by a hash of the key."""
    known = labels.select(col(key), col(label)).where(col(key).isNotNull())
    return known.where(col(label) == 1).orderBy(F.xxhash64(col(key))).limit(rows_per_class).union(
        known.where(col(label) == 0).orderBy(F.xxhash64(col(key))).limit(rows_per_class))


def _dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: they are the dictionary
        return b"".join(samples)[-size:]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of greatest likelihood, held back a little so that they stay finite."""
    scale = x.std() or 1.0
    design, weights = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2),
                               design.T @ (y - p) - 1e-2 * weights)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
    return float(weights[0] / scale), float(weights[1])


def fit(labelled: DataFrame, text: str = "text", label: str = "label", dictionary_bytes: int = 400_000,
        blocks_per_class: int = 6000, calibration_rows: int = 20_000) -> Model:
    """Fit a model to texts labelled 1 (good) and 0 (bad); rows with another label don't count.

    Two thirds of the texts go into the dictionaries, at most
    ``blocks_per_class`` blocks of them for each label, and at most
    ``calibration_rows`` of the rest set the curve.  With only one label, or
    none, every text scores about the share of good texts, or 0.5.
    """
    rows = labelled.select(col(text).alias("text"), col(label).cast("int").alias("label")).where("label IN (0, 1)")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(3)))
    blocks = rows.where("part > 0").select("label", F.explode(F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{BLOCK_BYTES // 2}}}"), F.lit(0))).alias("block"))
    samples = {k: [r[0].encode() for r in blocks.where(F.col("label") == k).select("block")
                   .orderBy(F.xxhash64("block")).limit(blocks_per_class).collect()] for k in (0, 1)}
    model = Model(_dictionary(samples[1], dictionary_bytes), _dictionary(samples[0], dictionary_bytes))
    held = rows.where("part = 0").orderBy(F.xxhash64("text")).limit(calibration_rows)
    points = np.array(with_difference(held, model, "difference").select("difference", "label").collect(), float)
    return Model(model.good, model.bad, *(_logistic(*points.reshape(-1, 2).T) if len(points) else (0.0, 0.0)))
