"""Text quality classifier: logistic regression on hashed word n-grams.

Each text is a sparse vector of its words, word pairs and a few coarse word
shapes, hashed into a table of fixed size.  Weights are trained by
follow-the-regularised-leader (FTRL-Proximal) updates.  Every training task
learns from its own rows, and the models are averaged, so training reads all
labelled rows and no task holds more than its share.  Scoring is a sparse dot
product per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.llm.textcodes import TextBlock, find_words, gram_codes, text_blocks

TABLE_BITS = 18
SHAPE_SEED, PAIR_SEED = 11, 12
ALPHA, BETA, L1, L2 = 0.1, 1.0, 0.02, 0.1
EPOCHS = 3
#: Labelled rows that train the model at most, and those of one task.
TRAINING_ROWS = 40_000
TASK_ROWS = 10_000
#: Features that a training task holds at a time; it learns them in several
#: epochs before it reads on.
HELD_FEATURES = 3_000_000
#: Bytes of text whose features are computed at a time; they take many times
#: as much memory.
FEATURE_BYTES = 1 << 20
#: Slices of the weights that are averaged apart.
SLICES = 64

Batches = Iterator[pa.RecordBatch]
_KINDS = np.zeros(256, np.uint8)
_KINDS[ord("a") : ord("z") + 1] = 1
_KINDS[ord("A") : ord("Z") + 1] = 2
_KINDS[ord("0") : ord("9") + 1] = 4
_KINDS[128:] = 8
_KINDS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 16
_KINDS[list(b".,")] = 32


class Features(NamedTuple):
    """Sparse rows: those of text i are from ``bounds[i]`` to ``bounds[i + 1]``."""

    cells: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def features(block: TextBlock) -> Features:
    """Hashed n-grams of each text, weighted by the root of their share of
    the text and scaled to length one."""
    words = find_words(block, fold_case=True)
    count = len(words.bounds) - 1
    word_text = words.texts()
    shapes = np.zeros(len(words.codes), np.uint64)
    if len(shapes):
        inside = np.zeros(2 * len(words.starts), np.int64)
        inside[::2], inside[1::2] = words.starts, words.ends
        kinds = np.append(_KINDS[block.data], 0)
        shapes = np.bitwise_or.reduceat(kinds, inside)[::2].astype(np.uint64)
    repeats = np.zeros(len(words.codes), bool)
    repeats[1:] = (words.codes[1:] == words.codes[:-1]) & (word_text[1:] == word_text[:-1])
    shapes = (shapes << np.uint64(1)) | repeats
    first, pairs = gram_codes(words, 2, PAIR_SEED)
    mask = np.uint64((1 << TABLE_BITS) - 1)
    shape_cells = (shapes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)
    cells = np.concatenate([words.codes & mask, pairs & mask, shape_cells]).astype(np.int64)
    texts = np.concatenate([word_text, word_text[first], word_text])
    keys, n = np.unique(texts << TABLE_BITS | cells, return_counts=True)
    texts, cells = keys >> TABLE_BITS, keys & int(mask)
    values = np.sqrt(n / np.maximum(np.diff(words.bounds), 1)[texts])
    bounds = np.searchsorted(texts, np.arange(count + 1))
    norms = np.sqrt(np.bincount(texts, values * values, count))
    return Features(cells, values / norms[texts], bounds)


class Ftrl:
    """FTRL-Proximal state of a logistic regression; cell -1 is the bias."""

    def __init__(self) -> None:
        self.z = np.zeros((1 << TABLE_BITS) + 1)
        self.n = np.zeros((1 << TABLE_BITS) + 1)

    def weights(self, cells: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[cells], self.n[cells]
        active = np.abs(z) > L1
        return np.where(active, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)

    def learn(self, cells: np.ndarray, values: np.ndarray, label: float, weight: float) -> None:
        w = self.weights(cells)
        gradient = weight * (_sigmoid(w @ values) - label) * values
        n = self.n[cells]
        self.z[cells] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ALPHA * w
        self.n[cells] = n + gradient**2


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _train(balance: float, held: int = HELD_FEATURES) -> Callable[[Batches], Batches]:
    """One model per task, from the task's rows in several epochs, in slices."""

    def run(batches: Batches) -> Batches:
        model, random = Ftrl(), np.random.default_rng(7)
        rows, size, count = [], 0, 0

        def learn() -> None:
            for _ in range(EPOCHS):
                for k in random.permutation(len(rows)):
                    cells, values, label = rows[k]
                    model.learn(cells, values, label, 1.0 if label else balance)
            rows.clear()

        for batch in batches:
            labels = batch.column(0).to_pylist()
            for block in text_blocks(batch.column(1), FEATURE_BYTES):
                x = features(block)
                for k, label in enumerate(labels[block.rows]):
                    own = slice(x.bounds[k], x.bounds[k + 1])
                    rows.append((np.append(x.cells[own], -1), np.append(x.values[own], 1.0), label))
                    size, count = size + own.stop - own.start, count + 1
                    if size >= held:
                        learn()
                        size = 0
        learn()
        if count:
            parts = np.array_split(model.weights(slice(None)).astype(np.float32), SLICES)
            task, n = np.full(SLICES, TaskContext.get().partitionId()), np.full(SLICES, count)
            columns = [np.arange(SLICES), task, n, [part.tobytes() for part in parts]]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["slice", "task", "n", "weights"])

    return run


def _average(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
    models = pa.Table.from_batches(batches).sort_by("task").to_pylist()  # sums of floats depend on the order
    total = sum(model["n"] for model in models)
    weights = np.zeros(len(models[0]["weights"]) // 4, np.float32)
    for model in models:
        weights += np.frombuffer(model["weights"], np.float32) * np.float32(model["n"] / total)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([weights.tobytes()])], ["slice", "weights"])


def average_models(models: DataFrame) -> DataFrame:
    """Mean of the models of all tasks (``slice``, ``task``, ``n`` rows learnt,
    ``weights``), each weighted by its rows: one row (``slice``, ``weights``)
    per slice, however many tasks there are."""
    return models.groupBy("slice").applyInArrow(_average, "slice long, weights binary")


def train_quality(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of the classifier from ``documents`` (``doc_id``, ``text``) and
    their ``labels`` (``doc_id``, ``quality`` 0 or 1).

    About ``TRAINING_ROWS`` labels are used at most, chosen by a hash of their
    doc_id.  So they are few enough to be broadcast, and only the texts that
    train the model are shuffled.  Rows of the rarer low quality weigh as much
    in sum as the others do.  Labels without a quality, a doc_id or a document
    are left out; without any, all weights are 0 and every score is one half.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("label")).distinct()
    count, good = known.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not count:
        return np.zeros((1 << TABLE_BITS) + 1, np.float32)
    if count > TRAINING_ROWS:
        place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
        known = known.where(place < int(1_000_000 * TRAINING_ROWS / count))
    rows = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    tasks = -(-min(count, TRAINING_ROWS) // TASK_ROWS)
    balance = float(np.sqrt(max(good, 1) / max(count - good, 1)))
    dealt = rows.repartition(tasks, F.xxhash64("doc_id")).select("label", "text")
    models = dealt.mapInArrow(_train(balance), "slice long, task long, n long, weights binary")
    parts = {row["slice"]: np.frombuffer(row["weights"], np.float32) for row in average_models(models).collect()}
    return np.concatenate([parts[k] for k in sorted(parts)]) if parts else np.zeros((1 << TABLE_BITS) + 1, np.float32)


def _scores(weights: np.ndarray, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores of the texts, in blocks of bounded size."""
    for block in text_blocks(texts, FEATURE_BYTES):
        x = features(block)
        total = np.append(0, np.cumsum(weights[x.cells] * x.values))
        yield block.rows, _sigmoid(total[x.bounds[1:]] - total[x.bounds[:-1]] + weights[-1])


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score of each whole text, from 0 to 1 (good): one row (``doc_id``,
    ``score``) per row of ``documents``.  A null text is scored as an empty
    one, by the bias alone.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for rows, scores in _scores(shared.value, batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], pa.array(scores)], ["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double")


def good_documents(documents: DataFrame, weights: np.ndarray, least: float) -> DataFrame:
    """Rows of ``documents``, with all their columns, whose text scores at
    least ``least``.  They are filtered where they are read, without a join."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for rows, scores in _scores(shared.value, batch.column("text")):
                yield batch.slice(rows.start, len(scores)).filter(pa.array(scores >= least))

    return documents.mapInArrow(run, documents.schema)
