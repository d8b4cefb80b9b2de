import hashlib
import random
import re

from pyspark.sql import functions as F

from keyfall.llm import sketches

TEXTS = ["", None, " \n", "one", "one two", "ab cdé fg ü 日本 x", "a b c d e f g", "a b c d e f g"]


def made_up_texts(count):
    rng = random.Random(count)
    return [" ".join(str(rng.randint(0, 10**6)) for _ in range(rng.choice([3, 40, 900]))) for _ in range(count)]


def reference_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_next_and_edited_texts_in_order_of_ids(spark):
    texts = TEXTS + made_up_texts(40)
    rng = random.Random(2)
    ids = rng.sample(range(-50, 10**6), len(texts))
    got = {r[0]: r for r in sketches.with_edited(spark.createDataFrame(
        list(zip(ids, texts)), "doc_id bigint, text string")).collect()}
    ordered = sorted(zip(ids, (t or "" for t in texts)))
    assert len(got) == len(texts)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        assert (got[i].next_text, got[i].edited) == (after, text[:len(text) - half] + after[:half])


def test_odd_ids(spark):
    rows = [(None, "a b"), (3, "c d"), (3, "c d"), (None, None)]
    got = sketches.with_edited(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), r.text, str(r.next_text)) for r in got) == [
        ("3", "c d", "c d"), ("3", "c d", "c d"), ("None", "", "None"), ("None", "a b", "None")]
    assert sketches.with_edited(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    assert [r.next_text for r in sketches.with_edited(
        spark.createDataFrame([(5, "x y")], "doc_id bigint, text string")).collect()] == ["x y"]


def test_estimates(spark):
    base = made_up_texts(60)
    pairs = [(a, b) for a in TEXTS for b in TEXTS] + [
        (t, " ".join(t.split()[:len(t.split()) * i // 60]) + " new words here") for i, t in enumerate(base)]
    df = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", sketches.sketch(F.coalesce("a", F.lit(""))).alias("x"),
        sketches.sketch(F.coalesce("b", F.lit(""))).alias("y"))
    rows = df.select("a", "b", sketches.resemblance(df.x, df.y), sketches.containment(df.x, df.y),
                     sketches.distinct_shingles(df.x), sketches.as_text(df.x), sketches.as_text(df.y)).collect()
    for a, b, alike, within, distinct, left, right in rows:
        x, y = reference_shingles(a), reference_shingles(b)
        assert abs(alike - (len(x & y) / len(x | y) if x | y else 1)) < 0.1
        assert abs(within - (len(x & y) / len(x) if x else 1)) < 0.15
        assert abs(distinct - len(x)) <= (0.2 * len(x) if len(x) >= sketches.K else 0)
        assert (left == right) == (x == y)


def test_merged_groups_equal_sketch_of_all_shingles(spark):
    df = spark.createDataFrame([(i % 3, t) for i, t in enumerate(made_up_texts(30))], "part int, text string")
    df = df.withColumn("sketch", sketches.sketch(F.col("text")))
    want = {}
    for r in df.collect():
        want.setdefault(r.part, set()).update(r.sketch)
    got = {r.part: r.sketch for r in sketches.merge_groups(df, ["part"]).collect()}
    assert got == {k: sorted(v)[:sketches.K] for k, v in want.items()}


def test_digest_of_edited_text(spark):
    row = sketches.with_edited(spark.createDataFrame([(1, "äbcd"), (2, "xy")], "doc_id bigint, text string")).select(
        "doc_id", F.sha2("edited", 256)).orderBy("doc_id").collect()
    assert row[0][1] == hashlib.sha256("äbxy".encode()).hexdigest()
