import numpy as np
import pytest
from pyspark.sql import functions as F

from webtally.llm import nearest


def by_hand(vectors, k=5):
    ids, found = sorted(vectors), {}
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in ids}
    for q in ids:
        if q % 5 == 0:
            found[q] = sorted(((-float(unit[q] @ unit[i]), i) for i in ids if i != q))[:k]
    return found


@pytest.mark.parametrize("block", [7, nearest.QUERIES])
def test_same_as_all_cosines(spark, block):
    """Made-up clusters of vectors beside rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 24))
    vectors = {i: (centres[i % 9] + 0.4 * rng.normal(size=24)).tolist() for i in range(600)}
    odd = [(1000, None), (1005, [0.0] * 24), (1010, [None, *[1.0] * 23]), (1015, [float("nan")] * 24),
           (1020, [float("inf")] * 24), (1025, [1.0]), (None, [1.0] * 24), (5, vectors[5]), (1030, [])]
    df = spark.createDataFrame([(*x, 1) for x in [*vectors.items(), *odd]], "vec_id bigint, embedding array<double>, rank int").repartition(3)
    got = {}
    for r in nearest.search(df, F.col("vec_id") % 5 == 0, block=block).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    want = by_hand(vectors)
    assert got.keys() == want.keys()
    assert [[i for _, i in x] for x in got.values()] == [[i for _, i in want[q]] for q in got]
    assert all(abs(a + b) < 1e-12 for q in got for (a, _), (b, _) in zip(got[q], want[q], strict=True))


def test_ties_and_few_rows(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)], "vec_id bigint, embedding array<float>")
    rows = nearest.search(df, F.col("vec_id") == 2).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in rows] == [(1, 0), (2, 1), (3, 3)]
    assert nearest.search(df.limit(0), F.lit(True)).collect() == []
