import re
from collections import Counter

import numpy as np
import pytest

from keyfall.llm import line_labels
from keyfall.llm.labelled import is_held_out
from keyfall.sources.tables import read_table

TEXTS = [None, "", "\n\n", "a", "a a a a a", "x y z x y z w", "same line\nsame line\n\n same line\nsame line",
         "é#* <b>|  &$% ü\x0b9", "a b\nc a b c a\rb c" * 20, "word " * 60, "no break " + "long" * 400,
         "last\n", "trail  \ntrail  \ntrail"]


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    marked = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    seen, copies = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(marked),
            n < 50 or 100 * len(marked) > 50 * n)


def test_counts_equal_brute_force(spark, data_dir):
    model = line_labels.LineModel(np.eye(8, 2, 1), np.zeros((2, 2)))
    stored = [r.text for r in read_table(spark, f"{data_dir}/sf0.001", "documents").collect()]
    texts = TEXTS + stored
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r[0]: r[1:] for r in line_labels.quality_rules(docs, model).collect()}
    for i, text in enumerate(texts):
        want = reference_counts(text)
        assert got[i][:6] == want, text
        assert got[i][7] == (not want[-1])


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(0)
    for _ in range(30):
        model = line_labels.LineModel(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)))
        lines = rng.normal(size=(rng.integers(1, 8), 3))

        def score(labels):
            return (sum((lines @ model.lines)[t, y] for t, y in enumerate(labels))
                    + sum(model.neighbours[a, b] for a, b in zip(labels, labels[1:])))

        every = [[n >> i & 1 for i in range(len(lines))] for n in range(2 ** len(lines))]
        assert score(model.label(lines).astype(int)) == pytest.approx(max(map(score, every)))


def test_held_out_documents_are_judged_as_labelled(spark, data_dir):
    docs, labels = (read_table(spark, f"{data_dir}/sf0.01", t) for t in ("documents", "labels"))
    judged = line_labels.quality_rules(docs, line_labels.fit(docs, labels))
    rows = judged.where(~judged.base_failed).join(labels.where(is_held_out()), "doc_id").collect()
    assert np.mean([r.kept == bool(r.quality) for r in rows]) > 0.9


def test_without_labels_every_line_is_content(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60))))], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert line_labels.quality_rules(docs, line_labels.fit(docs, labels)).first().kept
