"""Quality rules: mark each line of a document as content or boilerplate and keep documents by their content.

A linear-chain conditional random field scores every line by a few measures
of its text, and every pair of neighbouring lines by their labels.  Viterbi
decoding finds the best labels of the whole document.  A document stays if
enough of its words stand in content lines.  Plain counts of words and
repetitions reject documents before that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfall.llm.labelled import labelled_sample
from keyfall.llm.words import IS_SPACE, TextBlock, mixed, text_blocks

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
# Bounds of the sample that the model is fitted on: documents, and runs of lines from them.
SAMPLE_DOCS = 4000
SAMPLE_RUNS = 8000
RUN_LINES = 32

MEASURES = ("constant", "upper-case letters per letter", "symbols per word", "exclamation marks per word",
            "digits per character", "words equal to the word before", "one divided by the number of words",
            "ends like a sentence")
_BYTES = np.arange(256)
_IS_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_IS_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_IS_LETTER = _IS_UPPER | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 0xC0)
_IS_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_IS_FIRST_OF_CHAR = (_BYTES & 0xC0) != 0x80


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of neighbouring ``edges``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[edges[1:]] - total[edges[:-1]]


class MeasuredBlock:
    """Word counts of a block's rows and measures of their lines; lines without a word are left out."""

    def __init__(self, block: TextBlock):
        data, offsets = block.data, block.offsets
        starts, ends, first_word = block.word_spans()
        hashes = block.hashes(starts, ends)
        row_of_word = np.repeat(np.arange(block.rows), np.diff(first_word))
        self.n_words = np.diff(first_word)
        self.word_chars = _sums(_IS_FIRST_OF_CHAR[data] & ~IS_SPACE[data], offsets)
        self.n_symbols = _sums(_IS_SYMBOL[data], offsets)
        self.n_repeat_words = _sums(_in_repeated_windows(hashes, row_of_word), first_word)

        line_edges = block.line_edges()
        words_before = np.searchsorted(starts, line_edges)
        used = np.diff(words_before) > 0
        line_starts, line_ends = line_edges[:-1][used], line_edges[1:][used]
        words = np.diff(words_before)[used]
        row_of_line = np.searchsorted(offsets, line_starts, "right") - 1
        text_ends = line_ends - (data[line_ends - 1] == 10) if len(line_ends) else line_ends
        keys = mixed(block.hashes(line_starts, text_ends) + row_of_line.astype(np.uint64))
        self.first_line = np.searchsorted(row_of_line, np.arange(block.rows + 1))
        _, first_seen = np.unique(keys, return_index=True)
        copies = np.ones(len(keys), bool)
        copies[first_seen] = False
        self.n_dup_lines = _sums(copies, self.first_line)

        def count(wanted: np.ndarray) -> np.ndarray:
            return _sums(wanted, line_edges)[used]

        same = np.zeros(len(hashes), bool)
        same[1:] = hashes[1:] == hashes[:-1]
        last_byte = data[ends[words_before[1:][used] - 1] - 1] if len(words) else data[:0]
        length = np.maximum(text_ends - line_starts, 1)
        self.line_words = words
        self.measures = np.stack([
            np.ones(len(words)), count(_IS_UPPER[data]) / np.maximum(count(_IS_LETTER[data]), 1),
            np.minimum(count(_IS_SYMBOL[data]) / np.maximum(words, 1), 2),
            np.minimum(count(data == 33) / np.maximum(words, 1), 2), count(_IS_DIGIT[data]) / length,
            _sums(same, words_before)[used] / np.maximum(words, 1), 1 / np.maximum(words, 1),
            np.isin(last_byte, list(b".!?"))], axis=1).astype(np.float32)


def _in_repeated_windows(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Marks the words in 3-word windows that their row has twice or more."""
    marked = np.zeros(len(hashes), bool)
    whole = np.flatnonzero(rows[2:] == rows[:-2])
    if len(whole):
        windows = mixed(mixed(mixed(hashes[whole]) + hashes[whole + 1]) + hashes[whole + 2])
        order = np.lexsort((windows, rows[whole]))
        same = (windows[order][1:] == windows[order][:-1]) & (rows[whole][order][1:] == rows[whole][order][:-1])
        found = np.zeros(len(whole), bool)
        found[order[1:][same]] = found[order[:-1][same]] = True
        for shift in range(3):
            marked[whole[found] + shift] = True
    return marked


@dataclass
class LineModel:
    """Weights of the random field for the labels 0 (boilerplate) and 1 (content)."""

    lines: np.ndarray  # by measure and label
    neighbours: np.ndarray  # by label of a line and of the next one

    def label(self, measures: np.ndarray) -> np.ndarray:
        """The most probable labels of a document's lines (Viterbi)."""
        scores = (measures @ self.lines).tolist()
        (stay0, turn1), (turn0, stay1) = self.neighbours.tolist()
        best0, best1 = scores[0]
        back = []
        for own0, own1 in scores[1:]:
            from0, from1 = best1 + turn0 > best0 + stay0, best1 + stay1 > best0 + turn1
            back.append((from0, from1))
            best0, best1 = (own0 + (best1 + turn0 if from0 else best0 + stay0),
                            own1 + (best1 + stay1 if from1 else best0 + turn1))
        labels = [best1 > best0]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1])


def train(runs: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = 150, rate: float = 0.2,
          decay: float = 1e-3) -> LineModel:
    """Fit the random field by gradient ascent on the likelihood of the labels.

    ``runs`` holds measures by run, line and measure, padded to equal length.
    All lines of a run carry the run's label.  The forward and backward passes
    go over all runs at once.
    """
    count, longest, width = runs.shape
    real = np.arange(longest) < lengths[:, None]
    truth = np.eye(2)[labels]
    weights, moment, square = np.zeros((width + 2, 2)), 0.0, 0.0
    total = real.sum()
    for step in range(1, steps + 1):
        own, pair = runs @ weights[:-2], weights[-2:]
        forward, backward = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            came = np.logaddexp.reduce(forward[:, t - 1, :, None] + pair, axis=1) + own[:, t]
            forward[:, t] = np.where(real[:, t, None], came, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            goes = np.logaddexp.reduce(pair + (own[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], goes, 0)
        whole = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        chance = np.exp(forward + backward - whole) * real[:, :, None]
        gradient = np.einsum("rtm,rtl->ml", runs, truth[:, None, :] * real[:, :, None] - chance)
        both = np.exp(forward[:, :-1, :, None] + pair + (own + backward)[:, 1:, None, :] - whole[..., None])
        seen = truth[:, None, :, None] * truth[:, None, None, :]
        turns = ((seen - both) * real[:, 1:, None, None]).sum(axis=(0, 1))
        gradient = np.concatenate([gradient, turns]) / total - decay * weights
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights += rate * moment / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(weights[:-2], weights[-2:])


def fit(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit the model on a bounded sample of labelled documents; their lines take the document's label.

    Without any labelled document, every line counts as content.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                lines = MeasuredBlock(block)
                labels = batch.column(1).slice(block.first_row, block.rows).to_pylist()
                runs = [(labels[row], lines.measures[at:min(at + RUN_LINES, to)])
                        for row, (start, to) in enumerate(zip(lines.first_line, lines.first_line[1:]))
                        for at in range(start, to, RUN_LINES)]
                yield pa.RecordBatch.from_arrays([pa.array([label for label, _ in runs], pa.int32()),
                                                  pa.array([run.tobytes() for _, run in runs], pa.binary())],
                                                 ["label", "run"])

    sample = (labelled_sample(docs, labels, SAMPLE_DOCS).select("text", "label")
              .mapInArrow(measured, "label int, run binary").orderBy(F.xxhash64("run"), "run", "label")
              .limit(SAMPLE_RUNS).collect())
    if not sample:
        return LineModel(np.eye(len(MEASURES), 2, 1), np.zeros((2, 2)))
    runs = np.zeros((len(sample), RUN_LINES, len(MEASURES)), np.float32)
    lengths = np.zeros(len(sample), int)
    for i, row in enumerate(sample):
        lines = np.frombuffer(row.run, np.float32).reshape(-1, len(MEASURES))
        runs[i, :len(lines)], lengths[i] = lines, len(lines)
    return train(runs, lengths, np.array([row.label for row in sample]))


def judge(block: TextBlock, model: LineModel) -> tuple[MeasuredBlock, np.ndarray, np.ndarray, np.ndarray]:
    """Measures of a block, and for each row whether the plain counts reject it, its content share and the verdict."""
    found, share = MeasuredBlock(block), np.zeros(block.rows)
    for row, (start, end) in enumerate(zip(found.first_line, found.first_line[1:])):
        if end > start:
            content = model.label(found.measures[start:end])
            share[row] = found.line_words[start:end][content].sum() / found.n_words[row]
    failed = (found.n_words < MIN_WORDS) | (100 * found.n_repeat_words > MAX_REPEATED_PERCENT * found.n_words)
    return found, failed, share, ~failed & (share >= MIN_CONTENT_SHARE)


def quality_rules(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for every document.

    Returns the id column, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in 3-word
    windows found twice or more), ``base_failed`` (too few words or too much
    repetition), ``content_share`` (share of words in content lines, 0 for a
    text without words) and ``kept``.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found, failed, share, kept = judge(block, model)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, block.rows),
                     *(pa.array(getattr(found, name).astype(np.int64)) for name in names),
                     pa.array(failed), pa.array(share), pa.array(kept)],
                    [id_col, *names, "base_failed", "content_share", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    counts = ", ".join(f"{name} bigint" for name in names)
    return docs.select(id_col, F.col(text_col).alias("_text")).mapInArrow(
        judged, f"`{id_col}` {kind}, {counts}, base_failed boolean, content_share double, kept boolean")


def drop_rejected(docs: DataFrame, model: LineModel, text_col: str = "text") -> DataFrame:
    """The rows whose text the quality rules keep, with all columns; only the text is sent to Python."""

    @F.arrow_udf("boolean")
    def kept(texts: pa.Array) -> pa.Array:
        verdicts = [judge(block, model)[-1] for block in text_blocks(texts)]
        return pa.array(np.concatenate([np.empty(0, bool), *verdicts]))

    return docs.where(kept(text_col))
