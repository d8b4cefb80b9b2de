import random
from collections import Counter

from pyspark.sql import functions as F

from keyfall.llm import packing


def reference_pack(pieces, capacity):
    bins = []
    for at in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        length, source, cluster = pieces[at]
        fits = [b for b in bins if sum(pieces[i][0] for i in b) + length <= capacity
                and not any((source is not None and pieces[i][1] == source)
                            or (cluster is not None and pieces[i][2] == cluster) for i in b)]
        if not fits:
            bins.append([])
        best = max(fits, key=lambda b: sum(pieces[i][0] for i in b)) if fits else bins[-1]
        best.append(at)
    return bins


def test_tightest_compatible_sequence_is_found():
    rng = random.Random(6)
    for _ in range(20):
        pieces = [(rng.randint(1, 40), rng.choice(["a", "b", "c", "d", None]), rng.choice([None, *range(30)]))
                  for _ in range(120)]
        places = packing.pack(pieces, 50)
        want = reference_pack(pieces, 50)
        assert len(set(places)) == len(want)
        assert sorted(Counter(places).values()) == sorted(map(len, want))


def test_all_tokens_are_packed_once_without_conflicts(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_DOCS", 60)
    rng = random.Random(7)
    rows = [(i, rng.choice([0, 5, 50, 100, 101, 260, None]), "hot" if rng.random() < 0.4 else str(i % 9), i % 70)
            for i in range(300)] + [(None, 30, None, None), (7, 33, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, n_tokens int, source string, cluster int")
    sequences = packing.pack_documents(docs, capacity=100).collect()
    assert len({s.sequence_id for s in sequences}) == len(sequences)
    pieces, source, cluster = [], {r[0]: r[2] for r in rows[:300]}, {r[0]: r[3] for r in rows[:300]}
    for s in sequences:
        assert s.n_tokens == sum(p.length for p in s.pieces) <= 100
        ids = [p.id for p in s.pieces if p.id not in (None, 7)]
        assert len({source[i] for i in ids}) == len({cluster[i] for i in ids}) == len(ids)
        pieces += [(p.id, t) for p in s.pieces for t in range(p.start, p.start + p.length)]
    assert Counter(pieces) == Counter((r[0], t) for r in rows for t in range(r[1] or 0))
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_near_copies_of_different_sources_are_kept_apart(spark):
    rng = random.Random(8)
    rows = []
    for i in range(0, 80, 2):
        # Made-up text and a copy of it with one changed word.
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(120)]
        changed = [*words[:60], "other", *words[61:]]
        rows += [(i, " ".join(words), f"s{i}"), (i + 1, " ".join(changed), f"s{i + 1}")]
    rows += [(80, "too short", "a"), (81, "Too short!", "b"), (82, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    lengths = docs.select("doc_id", "source", F.lit(10).alias("n_tokens"), packing.text_clusters().alias("cluster"))
    sequences = [[p.id // 2 for p in s.pieces] for s in packing.pack_documents(lengths, capacity=100).collect()]
    assert sum(map(len, sequences)) == 83
    assert all(len(set(s)) == len(s) for s in sequences)


def test_tokens_that_are_counted_already_are_not_counted_again(spark):
    docs = spark.createDataFrame([(1, "one text", "a", 5), (2, "another text", "b", 7)],
                                 "doc_id bigint, text string, source string, counted bigint")
    [row] = packing.pack_texts(docs, "no vocabulary is read", tokens_col="counted").collect()
    assert sorted((p.id, p.length) for p in row.pieces) == [(1, 5), (2, 7)]
