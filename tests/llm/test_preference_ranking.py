"""Scores learned from preferences: a plain fit, held-out labels and odd rows."""

import numpy as np

from tablesync.llm import preference_ranking


def test_steps_follow_the_preferences():
    values = np.arange(400, dtype=float)[:, None] % 100
    good = values[:, 0] >= 30
    model = preference_ranking.fit(values, good)
    scores = model.score(values)
    assert ((scores >= 0.5) == good).mean() > 0.97
    assert scores[good].min() >= scores[~good].max()


def test_pairs_prefer_good_rows_and_use_every_row():
    good = np.array([True, False, True, False, False])
    better, worse = preference_ranking.preference_pairs(good)
    assert good[better].all() and not good[worse].any() and set(better) | set(worse) == set(range(5))


def test_held_out_labels(spark, sf01):
    scored = preference_ranking.document_scores(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").toPandas()
    held_out = scored[scored["held_out"]]
    assert len(held_out) > 100 and (held_out["predicted"] == held_out["quality"]).mean() > 0.95
