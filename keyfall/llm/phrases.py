"""Phrase collocations: word sequences that occur far more often than their parts would meet by chance.

Counts come from a suffix tree over words that is never built as a whole.  The
text is read once for each step:

1. One-word prefixes are counted, then prefixes of two words.  A rare prefix
   is dropped, as nothing frequent begins with it.
2. The suffixes of the frequent prefixes, cut off after ``MAX_WORDS`` words,
   are grouped by prefix into subtrees that fit a task's memory.  A prefix
   with too many suffixes is spread over several.
3. Each group sorts its suffixes into a subtree.  A phrase's count is the total
   of the leaves below its node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfall.llm.storage import staged
from keyfall.llm.words import MULTIPLIER, TextBlock, mixed, text_blocks

MIN_COUNT = 100
MAX_WORDS = 5
UNKNOWN = "und"
# Distinct suffixes that one task sorts, about.
GROUP_SUFFIXES = 1 << 20
# Bits of the map of frequent prefixes that tasks get, and of the rows that Spark makes it of.
MAP_BITS, ROW_BITS = 1 << 25, 1 << 15

# A-Z count as a-z; punctuation and line ends of any kind part phrases like a newline.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?\n\x0b\x0c\r")] = 10


class PhraseWords:
    """The words of a block's rows: a key for each, which also depends on the language, and where phrases end."""

    def __init__(self, block: TextBlock, language_keys: np.ndarray):
        self.text = TextBlock(block.first_row, _PLAIN[block.data], block.offsets)
        self.starts, self.ends, first = self.text.word_spans()
        self.row = np.repeat(np.arange(block.rows), np.diff(first))
        self.keys = mixed(self.text.hashes(self.starts, self.ends) + language_keys[self.row])
        piece = np.searchsorted(np.flatnonzero(self.text.data == 10), self.starts)
        self.goes_on = np.zeros(len(self.keys), bool)
        self.goes_on[:-1] = (piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1])

    def words(self, at: np.ndarray) -> pa.Array:
        """The text of some words."""
        lengths = self.ends[at] - self.starts[at]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = self.text.data[np.arange(offsets[-1]) + np.repeat(self.starts[at] - offsets[:-1], lengths)]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())

    def pairs(self) -> np.ndarray:
        """The key of each word and the next; 0 where a phrase ends."""
        out = np.zeros(len(self.keys), np.uint64)
        out[:-1] = mixed(self.keys[:-1] * np.uint64(MULTIPLIER) + self.keys[1:])
        return np.where(self.goes_on, out, np.uint64(0))


def _mapped(docs: DataFrame, found: Callable[[PhraseWords, pa.Array], pa.RecordBatch], schema: str) -> DataFrame:
    """Rows that ``found`` gives for the words of each block and its rows' languages."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(0).dictionary_encode()
            keys = np.array([xxhash.xxh64_intdigest(name) for name in languages.dictionary.to_pylist()], np.uint64)
            keys = keys[languages.indices.to_numpy()]
            for block in text_blocks(batch.column(1)):
                rows = slice(block.first_row, block.first_row + block.rows)
                yield found(PhraseWords(block, keys[rows]), batch.column(0)[rows])

    return docs.mapInArrow(mapped, schema)


def _word_counts(words: PhraseWords, languages: pa.Array) -> pa.RecordBatch:
    keys, first, counts = np.unique(words.keys, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([languages.take(pa.array(words.row[first])), pa.array(keys.view(np.int64)),
                                       words.words(first), pa.array(counts)], ["lang", "key", "word", "n"])


def _is_marked(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    at = keys % np.uint64(MAP_BITS)
    return (marks[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _marks(keys: DataFrame):
    """A broadcast map of fixed size that marks some keys, and a few others that share a mark."""
    bit = F.pmod("key", F.lit(MAP_BITS))
    rows = keys.groupBy(F.floor(bit / ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(bit % ROW_BITS).alias("bits"))
    marks = np.zeros((MAP_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row in rows.collect():
        marks[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(marks.ravel())


def _prefix_pairs(docs: DataFrame, frequent_words) -> DataFrame:
    """Two-word prefixes (``key``) made of frequent words, with their number ``n`` in each block."""

    def counted(words: PhraseWords, _) -> pa.RecordBatch:
        frequent = _is_marked(words.keys, frequent_words.value)
        frequent[:-1] &= frequent[1:]
        keys, counts = np.unique(words.pairs()[frequent & words.goes_on], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    return _mapped(docs, counted, "key bigint, n bigint")


def _suffixes(docs: DataFrame, frequent_pairs, max_words: int) -> DataFrame:
    """Suffixes of two words or more (``words``, a list of keys), cut off before a rare pair or at ``max_words``."""

    def cut(words: PhraseWords, _) -> pa.RecordBatch:
        on = words.goes_on & _is_marked(words.pairs(), frequent_pairs.value)
        further = on.astype(np.int64)
        for _ in range(max_words - 2):
            further = on * (1 + np.append(further[1:], 0))
        starts = np.flatnonzero(on)
        size = further[starts] + 1
        whole = np.zeros(len(starts), np.uint64)
        for place in range(max_words):
            word = np.where(place < size, words.keys[np.minimum(starts + place, len(words.keys) - 1)], np.uint64(0))
            whole = mixed(whole * np.uint64(MULTIPLIER) + word)
        _, first, counts = np.unique(whole, return_index=True, return_counts=True)
        starts, size = starts[first], size[first]
        offsets = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], size)
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(
            pa.array(offsets.astype(np.int32)), pa.array(words.keys[at].view(np.int64))), pa.array(counts)],
            ["words", "n"])

    return _mapped(docs, cut, "words array<bigint>, n bigint")


def subtree(words: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The nodes of a suffix tree from its second level on: for each level, the phrases and their counts.

    ``words`` holds the suffixes, padded to equal length; ``sizes`` their
    words.  Sorted, the suffixes below a node stand together.
    """
    order = np.lexsort([sizes, *words.T[::-1]])
    words, sizes, counts = words[order], sizes[order], counts[order]
    for size in range(2, words.shape[1] + 1):
        below = sizes >= size
        phrases, leaves = words[below, :size], counts[below]
        if len(phrases):
            new = np.flatnonzero(np.append(True, (phrases[1:] != phrases[:-1]).any(axis=1)))
            yield phrases[new], np.add.reduceat(leaves, new)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """Counts of words and of phrases; ``docs`` has the columns ``lang`` and ``text``.

    The first table has ``lang``, ``key``, ``word`` and ``n`` of every word,
    the second ``words`` (a list of keys) and ``n`` of every phrase of 2 to
    ``max_words`` words that occurs ``min_count`` times or more.
    """
    words = staged(_mapped(docs, _word_counts, "lang string, key bigint, word string, n bigint")
                   .groupBy("lang", "key", "word").agg(F.sum("n").alias("n")), "word_counts")
    frequent_words = _marks(words.where(F.col("n") >= min_count).select("key"))
    pairs = (_prefix_pairs(docs, frequent_words).groupBy("key").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= min_count).select("key"))
    frequent_pairs = _marks(staged(pairs, "frequent_prefixes"))
    suffixes = staged(_suffixes(docs, frequent_pairs, max_words).groupBy("words").agg(F.sum("n").alias("n")), "suffixes")

    prefix = F.slice("words", 1, 2).alias("prefix")
    sizes = staged(suffixes.groupBy(prefix).agg(F.count("*").alias("suffixes")), "prefix_sizes")
    groups = max(1, -(-(sizes.agg(F.sum("suffixes")).first()[0] or 0) // GROUP_SUFFIXES))
    large = sizes.where(F.col("suffixes") > GROUP_SUFFIXES).select(
        "prefix", F.ceil(F.col("suffixes") * 2 / GROUP_SUFFIXES).alias("shares"))
    share = F.pmod(F.xxhash64("words"), F.coalesce("shares", F.lit(1)))
    grouped = suffixes.withColumn("prefix", prefix).join(large, "prefix", "left").select(
        F.pmod(F.xxhash64("prefix", share), F.lit(groups)).alias("group"), "words", "n")

    def built(key: tuple, table: pa.Table) -> pa.Table:
        lists = table["words"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        padded = np.zeros((len(sizes), max_words), np.int64)
        padded[np.arange(max_words) < sizes[:, None]] = lists.flatten().to_numpy()
        found = [pa.table({"words": pa.array([], pa.list_(pa.int64())), "n": pa.array([], pa.int64())})]
        for phrases, totals in subtree(padded, sizes, table["n"].to_numpy()):
            offsets = np.arange(len(phrases) + 1, dtype=np.int32) * phrases.shape[1]
            found.append(pa.table({"words": pa.ListArray.from_arrays(pa.array(offsets), pa.array(phrases.ravel())),
                                   "n": pa.array(totals)}))
        return pa.concat_tables(found)

    nodes = grouped.groupBy("group").applyInArrow(built, "words array<bigint>, n bigint")
    # The shares of a spread prefix add up here; all other nodes are whole already.
    return words, staged(nodes.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "phrases")


def _exact_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """1000 * a * n / (left * right), rounded down, in whole numbers of up to 38 digits."""
    a, n, left, right = (value.cast("decimal(18,0)") for value in (a, n, left, right))
    above, below = (a * n).cast("decimal(35,0)") * F.lit(1000).cast("decimal(4,0)"), left * right
    above = above.cast("decimal(38,0)")
    return ((above - above % below) / below).cast("decimal(38,0)").cast("bigint")


def collocations(docs: DataFrame, most: int = 2000, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``most`` strongest phrases of each language.

    A phrase is cut in two where its parts explain it best.  With counts ``a``
    of the phrase, ``l`` and ``r`` of the parts and ``n`` of all words of the
    language, its ``score`` is 1000 * a * n / (l * r), rounded down.  A phrase
    that is always part of the same longer phrase is left out.  Returns
    ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``; ties go to the more frequent phrase, then to the first in byte
    order.

    Words are parted by spaces and tabs, phrases also by line ends and any of
    ``.,;:!?``.  A null text is empty, a null language ``und``; repeated rows
    count each.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    words, phrases = phrase_counts(docs, min_count, max_words)
    frequent = staged(words.where(F.col("n") >= min_count), "frequent_words")
    parts = staged(phrases.union(frequent.select(F.array("key"), "n")), "phrase_parts")
    left, right = (parts.select(F.col("words").alias(name), F.col("n").alias(count))
                   for name, count in (("left", "l"), ("right", "r")))
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = staged(cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("left"),
                              F.slice("words", F.col("k") + 1, F.size("words")).alias("right"))
                  .join(left, "left").join(right, "right"), "phrase_cuts")
    # Counts can only fall with each further word, so the phrases of one word more tell.
    inside = cuts.where("k = size(words) - 1 and l = a").select(F.col("left").alias("words")).union(
        cuts.where("k = 1 and r = a").select("right")).distinct()

    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = frequent.select(F.col("key").alias("first"), "lang").join(totals, "lang")
    scored = cuts.withColumn("first", F.col("words")[0]).join(languages, "first").withColumn(
        "score", _exact_score(F.col("a"), F.col("total"), F.col("l"), F.col("r")))
    best = scored.groupBy("words", "lang", "a", F.col("total").alias("n")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).join(inside, "words", "left_anti")
    spelled = (best.select("words", F.posexplode("words").alias("at", "key")).join(frequent.select("key", "word"), "key")
               .groupBy("words").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))),
                                                              lambda w: w["word"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    return (best.join(spelled, "words").withColumn("rank", F.row_number().over(order).cast("bigint"))
            .where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
