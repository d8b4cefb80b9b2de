"""Best-fit packing of documents into training sequences of fixed length.

A sequence never holds two documents of one source or of one duplicate
cluster.  Documents are packed from the longest to the shortest.  The open
sequences are ordered by the room they have left; the search starts at the
least room that suffices and goes on to the next until a sequence fits that
has neither the document's source nor its cluster.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keyfall.llm.byte_bpe import broadcast_ranks, token_count
from keyfall.llm.copy_keys import copy_keys
from keyfall.llm.storage import staged

SEQUENCE_TOKENS = 2048
# Documents that one task packs together, on average: enough for a close fit, few enough for any task.
GROUP_DOCS = 4000


def pack(pieces: list[tuple[int, object, object]], capacity: int) -> list[int]:
    """The number of the sequence that each piece (length, source, cluster or list of clusters) goes to.

    Sources and clusters are bits in two masks of each sequence.  A cluster
    with one piece can't conflict and gets no bit; neither does null.
    """
    sources = {s: 1 << i for i, s in enumerate(dict.fromkeys(p[1] for p in pieces if p[1] is not None))}
    member = [set(p[2]) if isinstance(p[2], list) else {p[2]} for p in pieces]
    shared = [c for c, n in Counter(chain.from_iterable(member)).items() if n > 1 and c is not None]
    clusters = {c: 1 << i for i, c in enumerate(shared)}
    room: list[tuple[int, int]] = []  # tokens left and number of each open sequence
    masks: list[tuple[int, int]] = []
    out = [0] * len(pieces)
    for at in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        length, source, _ = pieces[at]
        source, cluster = sources.get(source, 0), sum(clusters.get(c, 0) for c in member[at])
        for place in range(bisect_left(room, (length, 0)), len(room)):
            left, number = room[place]
            if not (masks[number][0] & source or masks[number][1] & cluster):
                del room[place]
                break
        else:
            left, number = capacity, len(masks)
            masks.append((0, 0))
        masks[number] = masks[number][0] | source, masks[number][1] | cluster
        if left > length:
            insort(room, (left - length, number))
        out[at] = number
    return out


def pack_documents(lengths: DataFrame, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
                   length_col: str = "n_tokens", source_col: str = "source",
                   cluster_col: str = "cluster") -> DataFrame:
    """Pack documents, given their lengths, into sequences of at most ``capacity`` tokens.

    Returns a row for each sequence: ``sequence_id``, ``n_tokens`` and
    ``pieces``, a list of id, first token and number of tokens, in the order
    of the sequence.  A document longer than a sequence fills as many as it
    can alone, and its rest is packed like a document.  Documents without
    tokens are in no sequence.  The cluster column has a document's duplicate
    cluster or a list of them.

    Documents are dealt to tasks at random, so that sources and clusters of
    any size spread evenly; each task packs its own.
    """
    cluster = F.col(cluster_col)
    if not isinstance(lengths.schema[cluster_col].dataType, ArrayType):
        cluster = F.array(cluster)
    docs = lengths.select(F.col(id_col).alias("id"), F.col(length_col).cast("bigint").alias("length"),
                          F.col(source_col).cast("string").alias("source"),
                          cluster.alias("cluster"), F.xxhash64(cluster).alias("tie")).where("length > 0")
    groups = max(1, -(-docs.count() // GROUP_DOCS))
    dealt = docs.withColumn("group", F.pmod(F.xxhash64("id", "length", "tie"), F.lit(groups)).cast("int"))
    kind = lengths.schema[id_col].dataType.simpleString()
    piece = f"array<struct<id: {kind}, start: bigint, length: bigint>>"

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.sort_by([("length", "descending"), ("id", "ascending"), ("tie", "ascending")])
        ids, sizes, sources, clusters = (rows[c].to_pylist() for c in ("id", "length", "source", "cluster"))
        whole = [[{"id": i, "start": start, "length": capacity}] for i, size in zip(ids, sizes)
                 for start in range(0, size - capacity + 1, capacity)]
        rest = [(i, size - size % capacity, size % capacity, s, c)
                for i, size, s, c in zip(ids, sizes, sources, clusters) if size % capacity]
        places = pack([r[2:] for r in rest], capacity)
        mixed: list[list[dict]] = [[] for _ in range(max(places, default=-1) + 1)]
        for (i, start, length, _, _), place in zip(rest, places):
            mixed[place].append({"id": i, "start": start, "length": length})
        sequences = whole + mixed
        return pa.table({"sequence_id": [f"{key[0].as_py()}-{n}" for n in range(len(sequences))],
                         "n_tokens": pa.array([sum(p["length"] for p in s) for s in sequences], pa.int64()),
                         "pieces": pa.array(sequences, pa.list_(pa.struct([
                             ("id", rows.schema.field("id").type), ("start", pa.int64()), ("length", pa.int64())])))})

    return dealt.groupBy("group").applyInArrow(packed, f"sequence_id string, n_tokens bigint, pieces {piece}")


def text_clusters(text_col: str = "text") -> Column:
    """Clusters of a text: one for texts equal but for case, white space and punctuation, others for near copies."""
    plain = F.regexp_replace(F.lower(F.coalesce(text_col, F.lit(""))), r"[\s\p{Punct}]+", "")
    return F.concat(F.array(F.xxhash64(plain)), copy_keys(text_col))


def pack_texts(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id",
               text_col: str = "text", source_col: str = "source", tokens_col: str | None = None) -> DataFrame:
    """Count the tokens of texts and pack them by :func:`pack_documents`, near copies in different sequences.

    ``tokens_col`` names a column with the number of tokens, if they are counted already.
    """
    # Both Python columns read the text in one pass, so a task needs one worker.
    tokens = F.col(tokens_col) if tokens_col else token_count(broadcast_ranks(docs, vocabulary), text_col)
    measured = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                           text_clusters(text_col).alias("cluster"), tokens.alias("n_tokens"))
    return pack_documents(staged(measured, "document_lengths"), capacity, "id")
