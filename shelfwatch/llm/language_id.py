"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its byte n-grams, which are hashed into a
fixed number of buckets; a linear layer turns the mean into one score per language.
Both layers are trained by stochastic gradient descent in numpy on a bounded sample.
Part of the sample calibrates the scores and the score below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from .common import text_runs

BUCKETS = 1 << 16
GRAMS = (2, 3, 4)
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
#: ASCII letters in lower case; other ASCII characters are one kind of gap.
_FOLD = np.array([c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)], np.uint32)


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket of the n-gram that starts at each byte, for each n; 0 where it would leave its text or holds gaps only."""
    folded = _FOLD[data]
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    letters = np.concatenate([[0], np.cumsum(folded != 32)])
    for n in GRAMS:
        size = max(0, len(data) - n + 1)
        h = np.full(size, n, np.uint32)
        for k in range(n):
            h = (h ^ folded[k:k + size]) * _FACTORS[k]
            h ^= h >> np.uint32(15)
        h = h % np.uint32(BUCKETS - 1) + np.uint32(1)
        h[(left[:size] < n) | (letters[n:] == letters[:size])] = 0
        yield h


@dataclass
class LanguageModel:
    """``table`` holds each bucket's contribution to each language's score; row 0 is empty."""

    languages: list[str]
    table: np.ndarray
    sharpness: float
    reject_below: float

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Language probabilities of each text, from all of its bytes."""
        n, total, count = len(offsets) - 1, np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
        filled = np.flatnonzero(np.diff(offsets))
        for h in gram_buckets(data, offsets):
            h = np.append(h, np.zeros(len(data) - len(h), np.uint32))
            if len(filled):
                count[filled] += np.add.reduceat(h > 0, offsets[filled], dtype=np.int64)
                for k in range(total.shape[1]):
                    total[filled, k] += np.add.reduceat(self.table[k][h], offsets[filled], dtype=np.float64)
        return softmax(self.sharpness * total / np.maximum(count, 1)[:, None]) if n else total


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(documents: DataFrame, sample_rows: int = 2000, key: str = "doc_id", size: int = 16, epochs: int = 6, lose: float = 0.001, seed: int = 5) -> LanguageModel:
    """Fit a model on the rows of ``documents`` that have a ``text`` and a ``lang``.

    About ``sample_rows`` rows, spread evenly over the languages, are used; the key
    only decides which.  A fifth of them is held back to calibrate the scores, and the
    rejection score is set well under what all but ``lose`` of its rightly labelled texts reach.
    """
    labelled = documents.where("text is not null and lang is not null")
    found = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not found:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), 1.0, 0.0)
    languages = sorted(found)
    chance = F.lit(0.0)
    for lang, n in found.items():
        chance = F.when(F.col("lang") == lang, F.lit(sample_rows / len(found) / n)).otherwise(chance)
    drawn = labelled.where(F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30) < chance)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = {"lang": b.column("lang").to_pylist(), "ids": [], "times": []}
            for _, data, offsets in text_runs(b, "text", 1):
                ids, times = np.unique(np.concatenate(list(gram_buckets(data, offsets))), return_counts=True)
                out["ids"].append(ids[ids > 0].astype(np.uint16).tobytes())
                out["times"].append(times[ids > 0].astype(np.float32).tobytes())
            yield pa.RecordBatch.from_pydict(out)

    rows = drawn.select("lang", "text").mapInArrow(counts, "lang string, ids binary, times binary").collect()
    rng = np.random.default_rng(seed)
    sample = sorted((r["ids"], r["times"], languages.index(r["lang"])) for r in rows if r["ids"])
    sample = [(np.frombuffer(a, np.uint16), np.frombuffer(b, np.float32), y) for a, b, y in sample]
    sample = [(a, b / b.sum(), y) for a, b, y in sample]
    rng.shuffle(sample)
    held, fit = sample[: len(sample) // 5], sample[len(sample) // 5:] or sample
    embed, linear = rng.normal(0, 0.1, (BUCKETS, size)), rng.normal(0, 0.1, (size, len(languages)))
    steps, step = epochs * len(fit), 0
    for _ in range(epochs):
        for at in rng.permutation(len(fit)):
            ids, share, y = fit[at]
            rate = 2.0 * (1 - step / steps)
            step += 1
            mean = share @ embed[ids]
            wrong = softmax(mean @ linear)
            wrong[y] -= 1
            back = linear @ wrong
            linear -= rate * 0.2 * np.outer(mean, wrong)
            # Scaled up, as each n-gram has only a small share of the mean.
            embed[ids] -= rate * (share * 50)[:, None] * back
    embed[0] = 0
    table = (embed @ linear).T.astype(np.float32).copy()
    raw = np.array([[share @ row[ids] for row in table] for ids, share, _ in held or fit])
    truth = np.array([y for *_, y in held or fit])
    loss = lambda s: -np.log(softmax(s * raw)[np.arange(len(truth)), truth] + 1e-12).mean()
    sharpness = min((2.0**p for p in np.arange(-3, 4, 0.25)), key=loss)
    best = softmax(sharpness * raw)
    right = best.max(1)[best.argmax(1) == truth]
    reject = float(np.quantile(right, lose)) * 0.75 if len(right) else 0.0
    return LanguageModel(languages, table, float(sharpness), reject)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every document, from its whole text.

    A text that is null or has no letter gets ``und`` with score 0 and is rejected, as is
    any text if the model knows no language.  ``rejected`` also marks texts that score
    below the calibrated limit.  Columns of these names are replaced; all others stay.
    """
    documents = documents.drop("lang_pred", "score", "rejected")
    names = documents.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            best = np.zeros((b.num_rows, 2))
            for row, data, offsets in text_runs(b, text):
                if model.languages:
                    p = model.probabilities(data, offsets)
                    best[row:row + len(p)] = np.stack([p.argmax(1), p.max(1)], 1)
            lang = np.array(model.languages or ["und"])[best[:, 0].astype(int)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(lang, pa.string()), pa.array(best[:, 1])], [*names, "lang_pred", "score"])

    schema = StructType([*documents.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    told = documents.mapInArrow(predict, schema)
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    return told.select(*names, F.when(letters, F.col("lang_pred")).otherwise("und").alias("lang_pred"), F.when(letters, F.least(F.col("score"), F.lit(1.0))).otherwise(0.0).alias("score"),
                       (~letters | (F.col("score") < model.reject_below)).alias("rejected"))
