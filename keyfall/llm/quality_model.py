"""Quality classifier: averaged vectors of words and character n-grams with a softmax output.

Words and n-grams are hashed into a fixed number of buckets, each with a
learned vector.  A document is the mean of its vectors.  The model is trained
by stochastic gradient descent on a bounded sample of labelled documents, and
scores whole texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfall.llm.labelled import labelled_sample
from keyfall.llm.words import TextBlock, text_blocks

BUCKET_BITS = 18
GRAM_LENGTHS = (2, 3)
DIMENSIONS = 8
# Labelled documents that the model is trained on, at most.
SAMPLE_DOCS = 6000
EPOCHS = 5
RATE = 0.2
KEEP_FROM = 0.7
# Buckets that every text has once, and that stand for a word equal to the word before.
END_OF_TEXT, REPEATED_WORD = 0, 1


def _buckets(hashes: np.ndarray, kind: int) -> np.ndarray:
    """Bucket of each hash; ``kind`` keeps words and n-grams of each length apart."""
    spread = (hashes + np.uint64(kind)) * np.uint64(0xD1342543DE82EF95)
    return np.maximum(spread >> np.uint64(64 - BUCKET_BITS), 2).astype(np.int32)


def features(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words, then of the n-grams of each length, each with the rows' borders among them."""
    starts, ends, first_word = block.word_spans()
    hashes = block.hashes(starts, ends)
    words = _buckets(hashes, 0)
    words[1:][hashes[1:] == hashes[:-1]] = REPEATED_WORD
    yield words, first_word
    chars = np.frombuffer(block.data.tobytes().decode(errors="replace").encode("utf-32-le"), "<u4").astype(np.uint64)
    before = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.offsets]
    row_end = np.repeat(before[1:], np.diff(before))
    for length in GRAM_LENGTHS:
        inside = np.flatnonzero(np.arange(length, len(chars) + 1) <= row_end[:max(len(chars) - length + 1, 0)])
        grams = chars[inside]
        for shift in range(1, length):
            grams = grams << np.uint64(21) | chars[inside + shift]
        counts = np.maximum(np.diff(before) - length + 1, 0)
        yield _buckets(grams, length), np.concatenate([[0], np.cumsum(counts)])


def document_vectors(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each row, its buckets and the share that each has in the row's mean."""
    parts = list(features(block))
    for row in range(block.rows):
        own = [ids[edges[row]:edges[row + 1]] for ids, edges in parts]
        buckets, counts = np.unique(np.concatenate([[END_OF_TEXT], *own]).astype(np.int32), return_counts=True)
        yield buckets, (counts / counts.sum()).astype(np.float32)


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> np.ndarray:
    """Train on documents' buckets and shares; returns for each bucket what it adds to the log-odds of label 1.

    Both outputs are linear in the mean vector, so after training a bucket's
    vector and the output weights fold into this one number.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    outputs = random.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
    size = np.mean([np.dot(shares, shares) for _, shares in rows])
    for step in range(EPOCHS * len(rows)):
        if step % len(rows) == 0:
            order = random.permutation(len(rows))
        at = order[step % len(rows)]
        buckets, shares = rows[at]
        rate = np.float32(RATE * (1 - step / (EPOCHS * len(rows))))
        mean = shares @ vectors[buckets]
        chances = np.exp(mean @ outputs)
        error = np.eye(2, dtype=np.float32)[labels[at]] - chances / chances.sum()
        vectors[buckets] += np.outer(shares, outputs @ error * (rate / np.float32(size)))
        outputs += rate * np.outer(mean, error)
    return vectors @ (outputs[:, 1] - outputs[:, 0])


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray | None:
    """Train in one task on a bounded sample of labelled documents; None if there is none.

    Only the trained numbers, whose count is fixed, come to the driver.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                rows = list(document_vectors(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(block.first_row, block.rows), pa.array([b.tobytes() for b, _ in rows]),
                     pa.array([s.tobytes() for _, s in rows])], ["label", "buckets", "shares"])

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            labels += batch.column(0).to_pylist()
            rows += [(np.frombuffer(b.as_py(), np.int32), np.frombuffer(s.as_py(), np.float32))
                     for b, s in zip(batch.column(1), batch.column(2))]
        if rows:
            order = sorted(range(len(rows)), key=lambda i: (rows[i][0].tobytes(), rows[i][1].tobytes(), labels[i]))
            weights = train([rows[i] for i in order], np.array(labels)[order])
            yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()])], ["weights"])

    sample = labelled_sample(docs, labels, SAMPLE_DOCS).select("text", "label")
    model = (sample.mapInArrow(vectors, "label int, buckets binary, shares binary").repartition(1)
             .mapInArrow(trained, "weights binary").collect())
    return np.frombuffer(model[0].weights, "<f4") if model else None


def score(docs: DataFrame, weights: np.ndarray | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``score`` (chance of label 1) and ``predicted`` for every row.

    Texts without a word or an n-gram get the score that the model gives to an
    empty text; without a model every score is 0.5.
    """
    table = docs.sparkSession.sparkContext.broadcast(
        weights if weights is not None else np.zeros(1 << BUCKET_BITS, np.float32))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = table.value
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                total, count = np.full(block.rows, float(weights[END_OF_TEXT])), np.ones(block.rows)
                for buckets, edges in features(block):
                    sums = np.concatenate([[0], np.cumsum(weights[buckets], dtype=np.float64)])
                    total += np.diff(sums[edges])
                    count += np.diff(edges)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.rows),
                                                  pa.array(1 / (1 + np.exp(-total / count)))], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, F.col(text_col).alias("_text"))
            .mapInArrow(scored, f"`{id_col}` {kind}, score double")
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))
