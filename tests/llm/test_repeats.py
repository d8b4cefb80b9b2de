import random

import pyarrow as pa

from keyfall.llm import repeats


def reference_marks(rows, size):
    """For each row, which words stand in a window that also stands earlier, or only later."""
    seen, order = {}, sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for r in order:
        words = (r[1] or "").split()
        for at in range(len(words) - size + 1):
            seen.setdefault(tuple(words[at:at + size]), []).append((r, at))
    earlier, later = {r: set() for r in order}, {r: set() for r in order}
    for places in seen.values():
        for n, (r, at) in enumerate(places):
            if n:
                earlier[r].update(range(at, at + size))
            elif len(places) > 1:
                later[r].update(range(at, at + size))
    return earlier, later


def made_up_rows():
    rng = random.Random(11)

    def prose(count, words=10**6):
        return [str(rng.randint(0, words)) for _ in range(count)]

    passages = [prose(n) for n in (7, 8, 9, 20, 60)]
    rows = [(1000, None), (1001, ""), (1002, "a b"), (1003, "be " * 50), (1003, "be " * 50), (1004, "be " * 9)]
    for i in range(60):
        parts = [prose(rng.randint(0, 30)) + rng.choice(passages) for _ in range(rng.randint(0, 3))]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(sum(parts, prose(5)))))
    rows += [(70 + i, " ".join(prose(40, 1))) for i in range(5)] + [(90 + i, rows[20][1]) for i in range(30)]
    return rows


def test_passages_equal_brute_force(spark):
    rows = made_up_rows()
    earlier, later = reference_marks(rows, 8)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, key string")
    got = {}
    for r in repeats.repeated_passages(docs, min_words=8).collect():
        got.setdefault((r.doc_id, r.earlier), set()).update(range(r.start, r.end))
    ids = {r[0]: r for r in rows}
    assert {i for i, _ in got} == {i for i, r in ids.items() if earlier[r] or later[r]}
    for i, r in ids.items():
        assert got.get((i, True), set()) == earlier[r]
        assert got.get((i, False), set()) == later[r]


def test_copies_have_one_passage(spark):
    shared, other = (" ".join(f"{c}{i}" for i in range(20)) for c in "ab")
    rows = [(i, f"own{i} {shared} end{i} {other if i % 2 else ''}") for i in range(4)]
    found = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), min_words=8).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.passage, set()).add((r.doc_id, r.start))
    assert sorted(map(sorted, groups.values())) == [[(0, 1), (1, 1), (2, 1), (3, 1)], [(1, 22), (3, 22)]]


def test_removal_keeps_the_first_copy_only(spark):
    rows = made_up_rows()
    earlier, _ = reference_marks(rows, 8)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, key string")
    got = repeats.remove_repeats(docs, min_words=8)
    assert got.columns == docs.columns and got.count() == len(rows)
    left = {r.doc_id: r.text for r in got.collect()}
    for r in rows:
        kept = [w for at, w in enumerate((r[1] or "").split()) if at not in earlier[r]]
        assert (left[r[0]] or "").split() == kept
        if not earlier[r]:
            assert left[r[0]] == r[1]


def test_rows_at_task_borders(spark):
    rows = [(k, i, i, 0) for i in range(50) for k in (1, 2, 100 + i)] + [(1, 3, 3, 0)]
    df = spark.createDataFrame(rows, "key bigint, id bigint, row bigint, place int")
    got = {(r.key, r.id): (r.earlier, r.later) for r in repeats.with_neighbours(df, "borders").collect()}
    assert got == {(k, i): (i > 0, i < 49) for k in (1, 2) for i in range(50)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeats.repeated_passages(docs).count() == 0 and repeats.remove_repeats(docs).count() == 0


def test_cutting_words():
    spans = [{"start": 0, "end": 1}, {"start": 2, "end": 4}]
    assert repeats.cut_words("é b\nc  d ", spans) == "b\n"
    assert pa.array([repeats.cut_words(None, spans)]).null_count == 1
