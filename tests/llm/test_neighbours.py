import numpy as np
import pytest

from keyfall.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, part string, score double"


def plain_search(rows, queries, k):
    """Every query against every row, sums in the order of components."""
    out = []
    for query_id, query in sorted(queries.items()):
        scored = [(-sum(a * b for a, b in zip(query, row)), vec_id) for vec_id, row in rows.items() if vec_id != query_id]
        out += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)]
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x", 0.5) for i, v in rows], SCHEMA)


def clustered(count, seed=1):
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(12, 16))[rng.integers(0, 12, count)] + rng.normal(size=(count, 16)) * 0.3
    return {i: row.tolist() for i, row in enumerate(values.astype(np.float32).astype(float))}


def test_odd_rows_equal_a_plain_search(spark):
    rows = {i: v[:3] for i, v in clustered(30).items()}
    for copy in range(30, 45):
        rows[copy] = rows[3]
    unused = [(50, None), (51, [0.0, 0.0, 0.0]), (52, [1.0, None, 2.0]), (53, [1.0, float("nan"), 2.0]),
              (54, [float("inf"), 1.0, 2.0]), (55, [1.0]), (56, []), (None, [9.0, 9.0, 9.0])]
    df = table(spark, [*rows.items(), *unused, (4, rows[4])])
    whole = neighbours.Router(np.zeros((4, 1)), 1.0)
    found = neighbours.nearest_neighbours(df, df.where("vec_id % 3 = 0 or vec_id > 45"), k=20, router=whole)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    found = sorted(map(tuple, found.collect()))
    wanted = plain_search(rows, {i: v for i, v in rows.items() if i % 3 == 0}, 20)
    assert [r[:3] for r in found] == [r[:3] for r in wanted]
    assert np.allclose([r[3] for r in found], [r[3] for r in wanted], rtol=1e-14)


def test_fewer_rows_than_neighbours_and_none(spark):
    df = table(spark, [(1, [1.0, 0.0]), (2, [0.5, 0.5])])
    assert [tuple(r) for r in neighbours.nearest_neighbours(df, df, k=20).orderBy("query_id").collect()] == [
        (1, 1, 2, 0.5), (2, 1, 1, 0.5)]
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_recall_with_several_partitions_and_many_copies(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PARTITION_ROWS", 100)
    monkeypatch.setattr(neighbours, "CELL_ROWS", 256)
    monkeypatch.setattr(neighbours, "CELL_QUERIES", 64)
    rows = clustered(2000)
    for copy in range(1000):
        rows[2000 + copy] = rows[7]
    df = table(spark, rows.items())
    router = neighbours.fit(df, 20)
    assert router.weights.shape[1] == 32 and router.probes < 16
    found = neighbours.nearest_neighbours(df, df.where("vec_id % 10 = 0"), k=20, router=router).collect()
    wanted = plain_search(rows, {i: v for i, v in rows.items() if i % 10 == 0}, 20)
    assert len(found) == len(wanted)
    assert len({(r.query_id, r.vec_id) for r in found} & {(q, v) for q, _, v, _ in wanted}) >= 0.9 * len(wanted)


def test_halves_keep_linked_nodes_together():
    links = np.array([[j for j in range(side, 20, 2) if j != i] for i in range(20) for side in [i % 2]])
    a, b = neighbours.halved(np.arange(20), links)
    assert sorted([*a, *b]) == list(range(20)) and {len({*(half % 2)}) for half in (a, b)} == {1}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_recall_on_stored_vectors(spark, data_dir, table_set):
    df = spark.read.parquet(f"{data_dir}/{table_set}/embeddings.parquet").where("embedding is not null")
    queries = df.where("vec_id % 20 = 0")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(df, queries).collect()}
    rows, asked = ({r.vec_id: r.embedding for r in part.collect()} for part in (df, queries))
    wanted = {(q, v) for q, _, v, _ in plain_search(rows, asked, 20)}
    assert len(found & wanted) >= 0.9 * len(wanted)
