"""Extra columns may have any name: they come back unchanged, or change nothing."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfall.llm import byte_bpe, line_labels, packing, quality_model, repeats, simhash, sketches, templates, url_filter

NAMES = ("row key keys map at marks marked id clean spans first last n copies words leaf template text_ _text _row _id "
         "_keys _clean _spans _map _at _marks _marked _range _place _hash _rank _match _label label host path gram "
         "simhash component_id document group length tie cluster_ score_ kept_ part vector steps").split()
PASSAGE = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with a shared line, a shared passage, copies and odd rows, and a column for every name."""
    texts = [f"{PASSAGE}\nAll rights of this page are reserved\nown {i} text {i * 7}" for i in range(6)]
    texts += [PASSAGE.upper()] * 2 + ["", None, "short"]
    rows = [(i, t, "s", *(f"{name} {i}" for name in NAMES)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, " + ", ".join(f"`{n}` string" for n in NAMES))


@pytest.mark.parametrize("operator", [
    templates.drop_recurring_lines, repeats.remove_repeats, simhash.drop_near_duplicates,
    lambda df: line_labels.drop_rejected(df, line_labels.LineModel(np.eye(8, 2, 1), np.zeros((2, 2))))])
def test_other_columns_come_back_unchanged(docs, operator):
    kept, plain = operator(docs), operator(docs.select("doc_id", "text"))
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert all(r[name] == f"{name} {r.doc_id}" for r in rows for name in NAMES)
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((r.doc_id, r.text or "") for r in plain.collect())


@pytest.mark.parametrize("operator", [
    repeats.repeated_passages, simhash.near_duplicates, sketches.with_edited,
    lambda df: quality_model.score(df, None),
    lambda df: url_filter.judge_urls(df.withColumnsRenamed({"doc_id": "page_id", "text": "url"})),
    lambda df: line_labels.quality_rules(df, line_labels.LineModel(np.eye(8, 2, 1), np.zeros((2, 2)))),
    lambda df: packing.pack_texts(df, byte_bpe.vocabulary_file()).select(F.sort_array("pieces.id").alias("ids"))])
def test_other_columns_change_nothing(docs, operator):
    with_names, plain = operator(docs), operator(docs.select("doc_id", "text", "source"))
    assert with_names.columns == plain.columns
    assert sorted(map(str, with_names.collect())) == sorted(map(str, plain.collect()))
