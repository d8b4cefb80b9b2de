import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from keyfall.llm import byte_bpe, packing
from keyfall.llm.stage_report import stage_report

SCHEMA = "doc_id bigint, text string, source string, lang string"


def _stages(vocabulary):
    """Drop some documents, cut texts, pack."""
    return [("drop", lambda docs: docs.where("text like '%keep%'")),
            ("cut", lambda docs: docs.withColumn("text", F.regexp_replace("text", " ?cut.*", ""))),
            ("pack", lambda docs: packing.pack_texts(docs, vocabulary))]


def test_amounts_by_group_and_stage(spark):
    vocabulary = byte_bpe.vocabulary_file()
    # Made-up documents: one is cut to nothing, others have no text or no source.
    rows = [(1, "keep this text", "a", "en"), (2, "keep one cut two three", "a", "en"), (3, "drop this", "a", "en"),
            (4, "cut keep", "a", "en"), (5, "keep é한 words", None, "ko"), (6, None, None, "ko"), (7, "", None, None)]
    with open(vocabulary, "rb") as file:
        ranks = byte_bpe.Vocabulary(file.read()).ranks
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def amounts(texts):
        return [len(texts), sum(map(len, texts)), sum(len(encoding.encode_ordinary(t)) for t in texts)]

    want = {}
    for group in {r[2:] for r in rows}:
        stored = [r[1] or "" for r in rows if r[2:] == group]
        steps = [stored, [t for t in stored if "keep" in t]]
        steps.append([t for t in (t.split("cut")[0].rstrip(" ") for t in steps[1]) if t])
        steps = [amounts(texts) for texts in [*steps, steps[2]]]
        for name, before, after in zip(("drop", "cut", "pack"), steps, steps[1:]):
            want[*group, name] = (*steps[0], *(b - a for b, a in zip(before, after)))
    found = stage_report(spark.createDataFrame(rows, SCHEMA), _stages(vocabulary), vocabulary)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == want


def test_empty_table(spark):
    vocabulary = byte_bpe.vocabulary_file()
    assert stage_report(spark.createDataFrame([], SCHEMA), _stages(vocabulary), vocabulary).count() == 0


@pytest.fixture(scope="module")
def report(spark, data_dir):
    return corpus_pipeline.removed_by_stage(spark, f"{data_dir}/sf0.001").collect()


def test_pipeline_totals(spark, data_dir, report):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    first = [r for r in report if r.stage == "quality_rules"]
    assert sum(r.documents for r in first) == docs.count()
    assert sum(r.characters for r in first) == docs.agg(F.sum(F.length("text"))).first()[0]
    assert len(report) == 5 * docs.select("source", "lang").distinct().count()
    assert all(r.removed_documents >= 0 and r.removed_characters >= 0 for r in report)
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").agg(F.sum("n_tokens")).first()[0]
    assert sum(r.tokens for r in first) - sum(r.removed_tokens for r in report) == packed
