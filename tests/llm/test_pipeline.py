from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyfall.llm.storage import staged
from keyfall.sources.tables import read_table


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """What goes into each stage and what comes out at the end."""
    tables = f"{data_dir}/sf0.01"
    docs = read_table(spark, tables, "documents")
    # Made-up odd rows: no text, no id, a repeated row.
    docs = docs.union(docs.orderBy("doc_id").limit(2)).union(docs.orderBy("doc_id").limit(1)
                                                             .withColumn("text", F.lit(None).cast("string")))
    docs = docs.union(docs.orderBy(F.desc("doc_id")).limit(1).withColumn("doc_id", F.lit(None).cast("bigint")))
    out = [staged(docs, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        out.append(staged(stage(spark, out[-1], tables), name.replace(" ", "_")))
    return out


def test_stages_return_the_columns_of_documents(stages):
    for df in stages[1:-1]:
        assert df.dtypes == stages[0].dtypes
        assert df.where(F.col("n_chars") != F.length("text")).count() == 0


def test_good_documents_stay_and_junk_goes(spark, data_dir, stages):
    labels = read_table(spark, f"{data_dir}/sf0.01", "labels")
    long_enough = stages[0].where(F.size(F.split("text", r"\s+")) > 60).join(labels, "doc_id")
    kept = stages[1].select("doc_id").distinct().withColumn("kept", F.lit(1))
    shares = {r.quality: r.share for r in long_enough.join(kept, "doc_id", "left").groupBy("quality").agg(
        F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert shares[1] > 0.97 and shares[0] < 0.1


def test_one_document_of_each_group_stays(stages):
    before, after = stages[2].collect(), stages[3].collect()
    texts = Counter(r.text for r in after)
    assert set(texts) <= {r.text for r in before} and max(texts.values()) == 1
    assert len(after) < len(before)


def test_every_kept_document_with_text_is_packed(stages):
    packed = stages[5].select(F.explode("pieces.id")).distinct().count()
    assert packed == stages[4].where("text != ''").select("doc_id").distinct().count()


def test_empty_table(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.count() == 0
