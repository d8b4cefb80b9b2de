"""The corpus pipeline: from raw documents to packed training sequences.

    from corpus_pipeline import run
    sequences = run(spark, "/data/tables")

Each stage works on all that the stage before kept.  Stages are written to the
shared folder in between, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfall.llm import byte_bpe, line_labels, packing, repeats, simhash, templates
from keyfall.llm.stage_report import TOKENS, stage_report
from keyfall.llm.storage import staged
from keyfall.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    return line_labels.drop_rejected(docs, line_labels.fit(docs, read_table(spark, sf_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents from all but the first of them."""
    return _with_length(templates.drop_recurring_lines(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more out of all documents but the first that has them."""
    return _with_length(repeats.remove_repeats(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str, tokens_col: str | None = None) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048 without two documents of one source or cluster."""
    return packing.pack_texts(docs, byte_bpe.vocabulary_file(), tokens_col=tokens_col)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate dedup", near_dedup),
    ("passage dedup", passage_dedup),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables and return the sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs


def removed_by_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages and return how much text each removes, by source and language."""
    names = ("quality_rules", "line_dedup", "near_duplicates", "passage_dedup", "packing")
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, (_, stage) in zip(names, STAGES, strict=True)]
    stages[-1] = names[-1], partial(stages[-1][1], tokens_col=TOKENS)
    return stage_report(read_table(spark, sf_dir, "documents"), stages, byte_bpe.vocabulary_file())
