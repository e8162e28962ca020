"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of the words of a text, so it misses words that
are harmless alone and toxic together, such as an insult with the mention of a
group. A factorization machine also gives every term a short vector, and the
product of two vectors is the weight of that pair. Terms are words and the
beginnings of words, which also catch inflected and compound forms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.arrow import text_bytes, text_slices
from chatlens.llm.words import BYTE, PLACE, mixed, word_hashes, word_spans
from chatlens.session import materialize

#: Hash buckets of terms, and numbers in the vector of a term.
BUCKETS, FACTORS = 2**20, 4
#: Lengths in bytes of the word beginnings that are terms.
PREFIXES = (4, 5, 6)
#: Most labelled texts that the model is fitted on; they are chosen by a hash of their id.
TRAINING_TEXTS = 20_000
#: A term is used if its share among toxic texts differs by so many standard errors.
LEAST_DEVIATION = 4.0
#: Passes over the training texts, step size and shrinkage of the fit.
PASSES, RATE, SHRINKAGE = 20, 0.1, 1e-4
#: Score from which a text counts as toxic.
THRESHOLD = 0.7

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def hashed_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every term of every text, repeats included."""
    data, offsets = text_bytes(pc.utf8_lower(pc.fill_null(column, "")))
    solid = _LETTER[data]
    starts, ends = word_spans(solid, offsets)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    rows, terms = [owner], [word_hashes(data, solid, starts, ends)]
    for length in PREFIXES:
        long = ends - starts >= length
        first = starts[long]
        terms.append(mixed(sum((BYTE[data[first + i]] * PLACE[i] for i in range(length)), np.full(len(first), length, np.uint64))))
        rows.append(owner[long])
    return np.concatenate(rows), (np.concatenate(terms) % np.uint64(BUCKETS)).astype(np.int64)


def text_terms(texts: DataFrame) -> DataFrame:
    """``(doc_id, toxic, terms)`` with the distinct buckets of each text as 32-bit integers."""
    def terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            row, term = np.divmod(np.unique(np.stack(hashed_terms(batch.column("text"))).T @ np.array([BUCKETS, 1])), BUCKETS)
            borders = np.searchsorted(row, np.arange(batch.num_rows + 1))
            packed = [term[a:b].astype(np.uint32).tobytes() for a, b in zip(borders, borders[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(packed, pa.binary())], ["doc_id", "toxic", "terms"])

    return texts.select("doc_id", "toxic", "text").mapInArrow(terms, "doc_id long, toxic int, terms binary")


class Model:
    """A fitted factorization machine: for each used bucket a weight and a vector."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, vectors: np.ndarray, bias: float):
        self.buckets, self.weights, self.vectors, self.bias = buckets, weights, vectors, bias

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability of each text to be toxic."""
        known = np.full(BUCKETS, -1, np.int32)
        known[self.buckets] = np.arange(len(self.buckets))
        row, term = hashed_terms(column)
        used = known[term]
        pairs = np.unique(row[used >= 0] * BUCKETS + used[used >= 0])
        row, used = np.divmod(pairs, BUCKETS)
        n = len(column)
        total = np.bincount(row, self.weights[used], n) + self.bias
        for factor in self.vectors.T:
            own = factor[used]
            total += 0.5 * (np.bincount(row, own, n) ** 2 - np.bincount(row, own**2, n))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit(toxic: np.ndarray, terms: list[np.ndarray]) -> Model:
    """Fit a model to texts given as sets of buckets, by stochastic gradient descent."""
    n, positive = len(toxic), int(toxic.sum())
    nothing = Model(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, FACTORS)), float(np.log((positive + 0.5) / (n - positive + 0.5))))
    if not 0 < positive < n:
        return nothing
    count = [np.bincount(np.concatenate([x for x, y in zip(terms, toxic) if y == side]), minlength=BUCKETS) for side in (0, 1)]
    share = (count[0] + count[1] + 1) / (n + 2)
    error = np.sqrt(share * (1 - share) * (1 / positive + 1 / (n - positive)))
    buckets = np.flatnonzero(np.abs(count[1] / positive - count[0] / (n - positive)) >= LEAST_DEVIATION * error)
    if not len(buckets):
        return nothing
    place = np.full(BUCKETS, -1)
    place[buckets] = np.arange(len(buckets))
    used = [x[x >= 0] for x in (place[t] for t in terms)]
    random = np.random.default_rng(5)
    values = np.concatenate([np.zeros((len(buckets), 1)), random.normal(0, 0.05, (len(buckets), FACTORS))], axis=1)
    slope = np.full_like(values, 1e-2)  # sums of squared gradients, which shrink the steps (AdaGrad)
    bias, bias_slope = nothing.bias, 1e-2
    for _ in range(PASSES):
        for i in random.permutation(n):
            own = used[i]
            mine = values[own]
            sums = mine[:, 1:].sum(axis=0)
            total = bias + mine[:, 0].sum() + 0.5 * (sums @ sums - (mine[:, 1:] ** 2).sum())
            off = 1 / (1 + np.exp(-np.clip(total, -500, 500))) - toxic[i]
            bias_slope += off * off
            bias -= RATE * off / np.sqrt(bias_slope)
            if len(own):
                gradient = SHRINKAGE * mine
                gradient[:, 0] += off
                gradient[:, 1:] += off * (sums - mine[:, 1:])
                slope[own] += gradient**2
                values[own] = mine - RATE * gradient / np.sqrt(slope[own])
    return Model(buckets, values[:, 0].copy(), values[:, 1:].copy(), float(bias))


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model in one task on at most ``TRAINING_TEXTS`` labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are passed over).
    The labelled ids are few enough to be sent to every task. Only the used terms
    with their weights come back.
    """
    chosen = (labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_TEXTS))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, terms = [], []
        for batch in batches:
            toxic += batch.column("toxic").to_pylist()
            terms += [np.frombuffer(x, np.uint32).astype(np.int32) for x in batch.column("terms").to_pylist()]
        model = fit(np.array(toxic, np.float64), terms)
        yield pa.RecordBatch.from_pylist([{"buckets": model.buckets.tolist(), "weights": model.weights.tolist(),
                                           "vectors": model.vectors.ravel().tolist(), "bias": model.bias}])

    fitted = materialize(text_terms(texts), "terms").repartition(1).sortWithinPartitions("doc_id", "toxic").mapInArrow(
        run, "buckets array<long>, weights array<double>, vectors array<double>, bias double").first()
    if fitted is None:
        return fit(np.zeros(0), [])
    return Model(np.array(fitted.buckets, np.int64), np.array(fitted.weights), np.array(fitted.vectors).reshape(-1, FACTORS), fitted.bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)``: how likely each whole text is toxic.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null or empty text
    gets the score of a text without known terms; repeated rows are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from the labels that are not held out."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    scores = score(docs, train(docs, labels.where(~held_out(F.col("doc_id")))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
