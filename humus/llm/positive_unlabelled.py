"""Quality scores learned from trusted good texts and unlabelled ones, without a single bad example.

The unlabelled texts are a mixture: a share of them, the class prior, is as good
as the trusted ones. So the risk of calling bad texts good can be written as that
of all unlabelled texts less that of their good part. On a finite sample the
difference can fall below zero, which a model reaches by learning texts by heart;
the non-negative risk stops there, and steps that would go on are turned back.

The class prior is estimated from the same two samples: a first model tells
trusted from unlabelled texts, and where bad texts are rarest, at its highest
scores, the ratio of both samples' shares is the prior.

Texts are seen by their shape: how large a share of them each punctuation mark,
capitals, digits and white space take up, and how many words repeat the word
before. The models are fitted on the driver from bounded samples; all documents
are scored in their own partitions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humus.llm.words import word_hashes

TRAINING_ROWS = 10_000  # trusted texts, and as many unlabelled ones, that the models are fitted on at most
STEPS = 400
PENALTY = 1e-3
LEAST_SHARE = 0.5  # of the trusted texts: the prior is read where at least so many score higher
ACCEPTED = 0.3  # least score of a text that is taken for good


def _classes() -> np.ndarray:
    """A class for each byte: one for each punctuation mark, and one for digits, capitals, other letters and white space."""
    kinds = np.arange(256)
    for group in (range(48, 58), range(65, 91), [*range(97, 123), *range(128, 256)], (9, 11, 12, 13, 32)):
        kinds[list(group)] = group[0]
    return np.unique(kinds, return_inverse=True)[1]


_CLASS = _classes()
SHAPES = int(_CLASS.max()) + 2


def shapes(texts: pa.Array) -> np.ndarray:
    """A row of SHAPES measures for each text: square roots of shares. Null and empty texts have zeros."""
    out = np.zeros((len(texts), SHAPES))
    for words in word_hashes(texts):
        n = len(words.rows) - 1
        part = texts.slice(words.first_row, n).cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset: part.offset + n + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[ends[0]: ends[-1]]
        size = np.diff(ends)
        counts = np.bincount(np.repeat(np.arange(n) * SHAPES, size) + _CLASS[data], minlength=n * SHAPES).reshape(n, SHAPES)
        row = words.row_of_word()
        again = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
        shares = counts / np.maximum(size, 1)[:, None]
        shares[:, -1] = np.bincount(row[1:][again], minlength=n) / np.maximum(np.diff(words.rows), 1)
        out[words.first_row: words.first_row + n] = np.sqrt(shares)
    return out


class Model(NamedTuple):
    centre: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((rows - self.centre) @ self.weights + self.bias, -700, 30)))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None = None) -> Model:
    """Minimise the non-negative risk under the class prior; without one, tell both samples apart."""
    centre, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.01
    good, mixed = (trusted - centre) / spread, (unlabelled - centre) / spread
    values = np.zeros(SHAPES + 1)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        model = Model(np.zeros(SHAPES), values[:-1], values[-1])
        on_good, on_mixed = model.score(good), model.score(mixed)
        # slopes of the logistic loss: -log(score) for texts taken for good, -log(1 - score) for bad
        as_good, as_bad, all_bad = (np.append(x @ rows, x.sum()) / len(rows) for x, rows in (
            (on_good - 1, good), (on_good, good), (on_mixed, mixed)))
        if prior is None:
            slope = as_good + all_bad
        else:
            bad_risk = -np.log(1 - on_mixed + 1e-12).mean() + prior * np.log(1 - on_good + 1e-12).mean()
            slope = prior * as_good + all_bad - prior * as_bad if bad_risk >= 0 else prior * as_bad - all_bad
        slope[:-1] += PENALTY * values[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Model(centre, values[:-1] / spread, values[-1])


def class_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones."""
    model = fit(trusted, unlabelled)
    good, mixed = np.sort(model.score(trusted)), np.sort(model.score(unlabelled))
    limits = good[: int(len(good) * (1 - LEAST_SHARE)) + 1]
    above = 1 - np.searchsorted(mixed, limits) / len(mixed)
    return float(np.clip((above / (1 - np.searchsorted(good, limits) / len(good))).min(), 0.01, 0.99))


def _shape_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = shapes(batch.column("text"))
        at = pa.array(np.arange(len(found) + 1, dtype=np.int32) * SHAPES)
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(at, pa.array(found.reshape(-1))), batch.column("trusted")],
                                         ["shape", "trusted"])


def train(docs: DataFrame, good: DataFrame) -> Model:
    """A model from the texts of `docs` that `good` (doc_id) names and from unlabelled ones, any of `docs`.

    Each sample has the TRAINING_ROWS documents with the smallest hash of doc_id; of several texts under one doc_id
    the smallest counts. Without a trusted text, no document scores above 0 noticeably.
    """
    def sample(ids: DataFrame) -> DataFrame:
        return ids.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)

    known = docs.select("doc_id", "text")
    chosen = sample(good).withColumn("trusted", F.lit(True)).union(sample(known).withColumn("trusted", F.lit(False)))
    texts = known.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "trusted").agg(F.min("text").alias("text"))
    table = texts.select("text", "trusted").mapInArrow(_shape_lists, "shape array<double>, trusted boolean").toArrow()
    rows = table.column("shape").combine_chunks().flatten().to_numpy().reshape(-1, SHAPES)
    trusted = np.array(table.column("trusted").to_pylist(), bool)
    if not trusted.any():
        return Model(np.zeros(SHAPES), np.zeros(SHAPES), -np.inf)
    return fit(rows[trusted], rows[~trusted], class_prior(rows[trusted], rows[~trusted]))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of `docs`, from 0 to 1; null texts count as empty ones."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(shapes(batch.column("text"))))],
                                             ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
