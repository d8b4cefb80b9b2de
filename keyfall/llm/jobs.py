"""Corpus jobs: each takes a session and the folder holding the tables.

Tables are ``<root>/<table>.parquet``.  A job applies one operator, with the
settings meant for production, to its whole table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfall.llm import (byte_bpe, chat, line_labels, neighbours, packing, phrases, quality_model, repeats, simhash,
                         sketches, templates, url_filter, vector_codes)
from keyfall.llm.labelled import is_held_out
from keyfall.llm.storage import staged
from keyfall.sources.tables import read_table


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary, decode the ids again, and give digests of both."""
    vocabulary = byte_bpe.vocabulary_file()
    encoded = byte_bpe.encode(read_table(spark, root, "documents"), vocabulary)
    digested = encoded.withColumn("ids_sha256", F.sha2("token_ids", 256))
    return (byte_bpe.decode(digested, vocabulary)
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document over 4-word shingles and group those linked at 4 or fewer differing bits."""
    grouped = simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=4, max_distance=4)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, share of content lines and verdict for every document."""
    docs = read_table(spark, root, "documents")
    return line_labels.quality_rules(docs, line_labels.fit(docs, read_table(spark, root, "labels")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Train the quality classifier on labels that are not held out and score every document."""
    docs = read_table(spark, root, "documents")
    scored = quality_model.score(docs, quality_model.fit(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")


def document_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and its half-edited text, and compare them and the next document."""
    texts = sketches.with_edited(read_table(spark, root, "documents"))
    sketched = texts.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        sketches.sketch(F.col("text")).alias("own"), sketches.sketch(F.col("edited")).alias("edited"),
        sketches.sketch(F.coalesce("next_text", F.lit(""))).alias("next"))
    return sketched.select(
        "doc_id", "n_chars", "edited_sha256", sketches.as_text(F.col("own")).alias("fingerprint"),
        sketches.as_text(F.col("edited")).alias("edited_fingerprint"),
        sketches.resemblance(F.col("own"), F.col("edited")).alias("near_edited"),
        sketches.resemblance(F.col("own"), F.col("next")).alias("near_next"),
        sketches.containment(F.col("own"), F.col("edited")).alias("part_in_edited"),
        sketches.distinct_shingles(F.col("own")).alias("distinct_shingles"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every page by the rules, then by the character models."""
    judged = url_filter.judge_urls(read_table(spark, root, "pages"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "log_ratio")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that stand in several places, by document and word numbers, with their copies."""
    found = staged(repeats.repeated_passages(read_table(spark, root, "documents")).drop("row"), "passages")
    return found.join(found.groupBy("passage").agg(F.count("*").alias("copies")), "passage").select(
        "doc_id", "start", "end", "earlier", "passage", "copies")


def line_templates(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return templates.drop_recurring_lines(docs, count_col="dropped_lines")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2,048."""
    return packing.pack_texts(read_table(spark, root, "documents"), byte_bpe.vocabulary_file())


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation, rendered once for each speaker with that speaker as the assistant."""
    return chat.rotate_speakers(read_table(spark, root, "conversations"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The code of every vector, its error and that of all vectors with its label, and a digest of the codebooks."""
    rows = read_table(spark, root, "embeddings").select(F.struct("vec_id", "label").alias("row"), "embedding")
    coded, books = vector_codes.compress(rows, id_col="row")
    digits = F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0"))
    error = F.aggregate("distances", F.lit(0).cast("bigint"), lambda total, distance: total + distance)
    coded = staged(coded.select("row.*", F.array_join(digits, "").alias("code"), error.alias("error")), "coded_vectors")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, of those that occur 100 times or more."""
    return phrases.collocations(read_table(spark, root, "documents"))
