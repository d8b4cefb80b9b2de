"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

The BPE encoding of a byte string has a property that makes it incremental:
cut after any of its tokens, the left part is the encoding of the bytes on the
left.  Each prefix of a piece therefore has exactly one valid last token, and
one number per byte is enough to read the encoding of every prefix.  Appending
bytes adds numbers at the end; after an edit, numbers are computed again only
until they agree with the old ones.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text is cut by this pattern, and each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# How far after its own end a match of SPLIT_PATTERN can depend on the text.
LOOKAHEAD = 2
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Entries kept by each of a worker's caches; a full cache starts again from empty.
CACHE_ENTRIES = 250_000
# Characters of text that are cut and encoded together; a longer text is encoded in steps.
BLOCK_CHARS = 1 << 21
# Rows that a task holds in encoded and decoded form at once.
ROWS_AT_ONCE = 1000


def vocabulary_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


class Vocabulary:
    """Token ranks, read from lines of base64-encoded token and rank."""

    def __init__(self, lines: bytes):
        pairs = (line.split() for line in lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self._halves: dict[int, tuple[int, int] | None] = {}
        self.known: dict[int, bool] = {}

    def merge(self, data: bytes) -> tuple[list[bytes], int]:
        """Encode by definition: merge the adjacent pair of lowest rank, leftmost first, until none is left.

        Also tells the length of the left part of the last merge.
        """
        parts, cut = [data[i:i + 1] for i in range(len(data))], 0
        while len(parts) > 1:
            found = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not found:
                break
            at = min(found)[1]
            cut = len(parts[at])
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts, cut

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte or a token that no merge makes."""
        if token not in self._halves:
            data = self.tokens[token]
            parts, cut = self.merge(data)
            made = len(data) > 1 and len(parts) == 1
            self._halves[token] = (self.ranks[data[:cut]], self.ranks[data[cut:]]) if made else None
        return self._halves[token]

    def stands_alone(self, token: int) -> bool:
        """Whether the token's bytes are encoded as this one token."""
        return len(self.tokens[token]) == 1 or self.halves(token) is not None

    def follows(self, last: int, token: int) -> bool:
        """Whether ``token`` can come after ``last`` (-1: at the start) in an encoding; ``known`` keeps the answer."""
        if len(self.known) >= CACHE_ENTRIES:
            self.known.clear()
        follows = self.stands_alone(token) and (last < 0 or self.stable(last, token))
        self.known[last << 32 | token] = follows
        return follows

    def stable(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when their bytes are encoded together.

        Both tokens are taken apart again, latest merge first.  What then lies
        on either side of the border existed at the same time, and would have
        merged if their pair came before the merges that used them up.
        """
        a, b = left, right
        a_used = b_used = len(self.ranks)
        while True:
            pair = self.ranks.get(self.tokens[a] + self.tokens[b], a_used)
            if pair < a_used and pair <= b_used:
                return False
            a_halves, b_halves = self.halves(a), self.halves(b)
            if b_halves and (b >= a or not a_halves):
                b, b_used = b_halves[0], b
            elif a_halves:
                a, a_used = a_halves[1], a
            else:
                return True


class Piece:
    """One piece of text with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def _last_token(self, end: int) -> int:
        vocabulary, last, data = self.vocabulary, self.last, self.data
        ranks, known = vocabulary.ranks, vocabulary.known
        for start in range(max(0, end - vocabulary.longest), end):
            token = ranks.get(data[start:end])
            if token is not None:
                follows = known.get(last[start] << 32 | token)
                if follows or follows is None and vocabulary.follows(last[start], token):
                    return token
        raise ValueError(f"the vocabulary lacks byte {data[end - 1]}")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; nothing before them is computed again."""
        self.data += more
        for end in range(len(self.last), len(self.data) + 1):
            self.last.append(self._last_token(end))

    def become(self, data: bytes) -> None:
        """Change to other data, keeping what holds for the prefix that both share."""
        shared = 0
        for old, new in zip(self.data, data):
            if old != new:
                break
            shared += 1
        self.data = data[:shared]
        del self.last[shared + 1:]
        self.append(data[shared:])

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of bytes start to end, computing again only what the edit changes.

        A prefix's last token depends on the ``longest`` entries before it, so
        after that many entries in a row equal the old ones, the rest holds.
        """
        old, shift = self.last, start + len(new) - end
        self.data = self.data[:start] + new + self.data[end:]
        self.last = old[:start + 1]
        same = 0
        for at in range(start + 1, len(self.data) + 1):
            if same >= self.vocabulary.longest:
                self.last += old[at - shift:]
                return
            self.last.append(self._last_token(at))
            same = same + 1 if at - shift > end and old[at - shift] == self.last[at] else 0

    def token_ids(self) -> list[int]:
        """Token ids, read backwards from the last token of the whole piece."""
        whole = self.vocabulary.ranks.get(self.data)
        if whole is not None:
            return [whole]
        ids, end = [], len(self.data)
        while end:
            ids.append(self.last[end])
            end -= len(self.vocabulary.tokens[ids[-1]])
        return ids[::-1]


class Encoder:
    """Encodes texts to packed ids (little-endian unsigned 32-bit) and decodes them."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary, self.pattern = vocabulary, regex.compile(pattern)
        self.packed: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces not met before, in order, so that each only adds to the prefix it shares with the last."""
        new = pieces.difference(self.packed)
        if len(self.packed) + len(new) > CACHE_ENTRIES:
            self.packed.clear()
            new = pieces
        state = Piece(self.vocabulary)
        for piece in sorted(new):
            state.become(piece.encode())
            self.packed[piece] = array("I", state.token_ids()).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        out: list[bytes] = []
        waiting: list[list[str]] = []
        size = 0
        for text in texts:
            if len(text) > BLOCK_CHARS:
                out += self._joined(waiting)
                waiting, size = [], 0
                matches = (m.group() for m in self.pattern.finditer(text))
                out.append(b"".join(iter(lambda: self._joined([list(islice(matches, BLOCK_CHARS))])[0], b"")))
                continue
            waiting.append(self.pattern.findall(text))
            size += len(text)
            if size > BLOCK_CHARS:
                out += self._joined(waiting)
                waiting, size = [], 0
        return out + self._joined(waiting)

    def _joined(self, texts: list[list[str]]) -> list[bytes]:
        self.learn(set().union(*texts))
        return [b"".join(map(self.packed.__getitem__, pieces)) for pieces in texts]

    def encode_piece(self, piece: str) -> bytes:
        """Packed ids of one match of the pattern."""
        return self._joined([[piece]])[0]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


class EncodedText:
    """A text with its pieces' ids, which takes edits without encoding the whole text again."""

    def __init__(self, encoder: Encoder, text: str = ""):
        self.encoder, self.text, self.ends, self.ids = encoder, "", [], []
        self.replace(0, 0, text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of characters start to end.

        Pieces that end well before the edit stay.  Splitting starts again
        after them and stops at the first cut behind the edit that the old
        text had too, because a match depends only on the text after its start.
        """
        shift = start + len(new) - end
        self.text = self.text[:start] + new + self.text[end:]
        keep = next((i for i, e in enumerate(self.ends) if e + LOOKAHEAD > start), len(self.ends))
        old = {e + shift: i for i, e in enumerate(self.ends) if e >= end}
        ends, ids, tail = self.ends[:keep], self.ids[:keep], len(self.ends)
        for match in self.encoder.pattern.finditer(self.text, ends[-1] if ends else 0):
            ends.append(match.end())
            ids.append(self.encoder.encode_piece(match.group()))
            if match.end() in old:
                tail = old[match.end()] + 1
                break
        self.ends = ends + [e + shift for e in self.ends[tail:]]
        self.ids = ids + self.ids[tail:]

    def packed(self) -> bytes:
        return b"".join(self.ids)


def broadcast_ranks(df: DataFrame, vocabulary: str) -> Broadcast:
    """Broadcast the rank file: its size is that of the vocabulary, whatever the corpus."""
    with open(vocabulary, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts: the id column, ``token_ids`` and ``n_tokens``.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers.
    Null and empty texts have no tokens.
    """
    ranks = broadcast_ranks(docs, vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(ranks.value))  # goes with the task, as workers live on
        for batch in _small(batches):
            packed = encoder.encode([text or "" for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(packed, pa.binary()), pa.array([len(p) // 4 for p in packed], pa.int64())],
                [id_col, "token_ids", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).alias("_text")).mapInArrow(
        encoded, f"`{id_col}` {kind}, token_ids binary, n_tokens bigint")


def token_count(ranks: Broadcast, text_col: str = "text") -> Column:
    """The number of tokens of a text, given the rank file from :func:`broadcast_ranks`; null counts as empty.

    Where the ids themselves aren't needed, the tiktoken library counts them faster.
    """
    loaded: list[tiktoken.Encoding] = []  # filled once in each task, and goes with it

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.array([0] * len(texts), pa.int64())
        if not loaded:
            loaded.append(tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                                            mergeable_ranks=Vocabulary(ranks.value).ranks))
        return pa.array([len(loaded[0].encode_ordinary(text.as_py() or "")) for text in texts], pa.int64())

    return counted(F.col(text_col))


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``n_tokens`` of whole texts, the same numbers as :func:`encode` gives."""
    return docs.select(id_col, token_count(broadcast_ranks(docs, vocabulary), text_col).alias("n_tokens"))


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """Replace packed token ids by ``decoded``, the bytes they stand for; other columns stay."""
    ranks = broadcast_ranks(encoded, vocabulary)
    others = [c for c in encoded.columns if c not in (ids_col, "decoded")]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(ranks.value))  # goes with the task, as workers live on
        for batch in _small(batches):
            texts = [encoder.decode(ids.as_py() or b"") for ids in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())],
                                             [*others, "decoded"])

    schema = encoded.select(*others, F.lit(b"").alias("decoded")).schema
    return encoded.select(*others, ids_col).mapInArrow(decoded, schema)
