"""Hard negatives against a search of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesync.llm import hard_negatives


def brute_force(rows, every, positives=5, negatives=10):
    """rows: (vec_id, label, integer vector)."""
    found = set()
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in rows if i != anchor and len(v) == len(vector))
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            window = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            found |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(window, 1)}
    return found


@pytest.mark.parametrize("size", [30, 8192])
def test_negatives_match_a_full_search(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "ROWS", size)
    monkeypatch.setattr(hard_negatives, "ANCHORS", size // 10)
    rng = np.random.default_rng(5)
    x = rng.integers(-2, 4, (240, 6))
    x[100:130] = x[7]  # one vector many times, so that many scores are equal
    rows = [(i * 3, int(rng.integers(0, 3)) if i > 150 else 1, v.tolist()) for i, v in enumerate(x)]
    rows += [(5000, 1, [3, 2]), (5005, 1, [1, 1]), (5010, 2, [1, 0]), (5011, 2, [2, 1]), (5015, 2, [2 ** 45, -3]), (5016, 1, [2 ** 20, 1])]
    odd = [(None, 1, [1.0] * 6), (1, None, [1.0] * 6), (2, 1, None), (4, 1, [1.0] * 5 + [None]), (5, 2, [float("nan")] * 6),
           (10, 2, [float("-inf")] * 6), (rows[0][0], rows[0][1], [float(c) for c in rows[0][2]]), (rows[0][0], 9, [0.0] * 6)]
    frame = spark.createDataFrame([(i, l, [float(c) + 0.25 for c in v], 0) for i, l, v in rows] + [(*r, 1) for r in odd],
                                  "vec_id long, label long, embedding array<double>, rank int").repartition(5)
    found = [tuple(r) for r in hard_negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0, scale=1).collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == brute_force(rows, 5)


def test_no_vectors(spark):
    frame = spark.createDataFrame([], "vec_id long, label long, embedding array<float>")
    assert hard_negatives.hard_negatives(frame, F.lit(True)).collect() == []
