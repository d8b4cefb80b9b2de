import math
import random

import numpy as np
import pytest

from keyfall.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """Lloyd's rounds with every part compared with every entry."""
    steps = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    width = len(steps[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in steps]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut:
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for at, group in members.items():
                book[at] = [sum(column) // len(group) for column in zip(*group)]
    return {i: [nearest(part, book) for part, book in zip(v, books)] for (i, _), v in zip(steps, cut)}, books


@pytest.mark.parametrize("rounds", [0, 1, 4])
def test_equals_plain_rounds(spark, rounds):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.01, 0.0, 0.01, rng.gauss(0, 0.1)]) for _ in range(12)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(50)]
    unused = [(-1, None), (-2, [float("nan")] * 12), (-3, [None] + [1.0] * 11), (-4, [float("-inf")] * 12), (900, [1.0])]
    shuffled = rows + unused
    rng.shuffle(shuffled)
    df = spark.createDataFrame([(v, i, "a") for i, v in shuffled], "embedding array<double>, vec_id bigint, codes string")
    coded, books = vector_codes.compress(df.where("vec_id != -1 or embedding is null"), parts=4, entries=16, rounds=rounds)
    wanted, wanted_books = plain_codes(rows, 4, 16, rounds)
    assert {r.vec_id: list(zip(r.distances, r.codes)) for r in coded.collect()} == wanted
    assert books.tolist() == wanted_books


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(5, [0.5, -0.5]), (6, [0.5, 0.25]), (None, [0.0, 0.0])], "vec_id bigint, embedding array<float>")
    coded, books = vector_codes.compress(df, parts=2)
    assert books.shape == (2, 2, 1) and coded.count() == 3
    coded, books = vector_codes.compress(df.limit(0), parts=2)
    assert books.size == 0 and coded.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(df, parts=3)


def test_only_moved_entries_are_compared():
    parts, book = np.array([[0], [10], [20]]), np.array([[1], [11], [4]])
    codes, distances = vector_codes.assign(parts, book, np.array([False, False, True]), np.array([0, 1, 2]),
                                           np.array([1, 1, 0]))
    assert codes.tolist() == [0, 1, 1] and distances.tolist() == [1, 1, 81]
