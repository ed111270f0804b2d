"""Vectors, archives, trees, components and the pipeline on small rows."""

import hashlib
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablesync.llm import boosted_trees, key_filter, vector_duplicates, warc
from tablesync.llm.components import connected_components


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(200, 260)] + [(3, 7), (5, 5), (7, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 3 for i in (3, 7, *range(200, 260))}}


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "PER_CELL", 60)
    monkeypatch.setattr(vector_duplicates, "BLOCK", 40)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 16))
    x[100:180] = x[:80] + rng.normal(size=(80, 16)) * 0.1
    x[180:220] = x[5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] + [1.0] * 15), (1004, [1.0]), (1005, [float("inf")] * 16)]
    found = vector_duplicates.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), reach=4.0)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    group = np.arange(len(x))
    for _ in x:
        group = np.minimum(group, np.where(near, group[None], len(x)).min(1))
    expected = {(i, int(near[i].sum()), int(group[i]), i == group[i]) for i in range(len(x))} | {(i, 0, i, True) for i, _ in odd}
    assert {tuple(r) for r in found.collect()} == expected


def test_links_across_cell_borders_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "PER_CELL", 50)
    rng = np.random.default_rng(4)
    x, aside = rng.normal(size=(2, 1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside -= (aside * x).sum(1, keepdims=True) * x
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = rng.uniform(0.901, 0.92, (1500, 1))
    both = np.concatenate([x, cosine * x + np.sqrt(1 - cosine ** 2) * aside])
    found = vector_duplicates.near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(both)], "vec_id long, embedding array<double>"))
    assert {(r.vec_id, r.n_links, r.component_id) for r in found.collect()} == {(i, 1, i % 1500) for i in range(3000)}


def test_vectors_of_each_length_are_compared(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "PER_CELL", 2)
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.1, 0.0]), (5, [0.0, 1.0, 0.0]), (6, [1.0, None, 0.0, 0.0])]
    found = vector_duplicates.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {(r.vec_id, r.n_links, r.component_id) for r in found.collect()} == {(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6)}


def test_cosines_next_to_the_limit_are_told_apart():
    rng = np.random.default_rng(6)
    x = vector_duplicates.unit(pd.Series(list(rng.normal(size=(300, 64)))))
    aside = rng.normal(size=(300, 64))
    aside -= (aside * x).sum(1, keepdims=True) * x
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    # Some lie 1e-9 above or below the limit, where single precision sees no difference; others are far from it.
    cosine = 0.9 + np.resize([1e-9, -1e-9, 0.05, -0.3], (300, 1))
    y = cosine * x + np.sqrt(1 - cosine ** 2) * aside
    assert (np.diag(vector_duplicates.near_pairs(x, y, 0.9)) == (cosine[:, 0] > 0.9)).all()
    assert (vector_duplicates.near_pairs(x, y, 0.9) == (x @ y.T >= 0.9)).all()
    assert vector_duplicates.near_pairs(x[:0], y, 0.9).shape == (0, 300)


def test_equal_vectors_are_one_whatever_the_sign_of_zero(spark):
    rows = [(3, [0.0, 1.0]), (2, [-0.0, 1.0]), (2, [1.0, 0.0]), (5, None), (None, [0.0, 1.0])]
    found = vector_duplicates.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, found.collect()), key=str) == [(2, 0, 2, True), (2, 1, 2, True), (3, 1, 2, False), (5, 0, 5, True), (None, 0, None, False)]


def test_vectors_of_floats_are_not_widened(spark):
    rows = [(1, [0.1, 1.0]), (2, [0.1, 1.1]), (3, [1.0, 0.1]), (4, [1.0, 0.1]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, None)]
    floats = vector_duplicates.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    doubles = vector_duplicates.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, floats.collect())) == sorted(map(tuple, doubles.collect())) == [
        (1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True), (6, 0, 6, True), (7, 0, 7, True)]
    assert "as array<double>" not in floats._jdf.queryExecution().optimizedPlan().toString()


def test_rows_find_their_vector_by_a_hash_first(spark):
    frame = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    plan = vector_duplicates.near_vectors(frame)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join LeftOuter, \(\(hash#\d+L = hash#\d+L\) AND ", plan)


def test_archives_survive_record_starts_inside_payloads(spark, workdir):
    fake = "WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(1, "u", "x" * 1200 + fake * 3), (2, None, None), (3, "a b", "é"), (4, "a", fake), (5, "a", "y" * 1000), (6, "a", "y" * 1000), (7, "a", "é")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{workdir}/w")
    found = {r.record_id: r for r in warc.read_archives(spark, f"{workdir}/w").collect()}
    assert len(found) == len(rows)
    for key, _, html in rows:
        record, payload = found[f"<urn:page:{key}>"], (html or "").encode()
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (record.record_type, record.refers_to) == (("revisit", "<urn:page:6>") if key == 5 else ("response", None))
        assert key == 5 or bytes(record.payload) == payload


@pytest.mark.parametrize("direction", [1, -1])
def test_trees_keep_to_a_direction_and_learn(direction):
    rng = np.random.default_rng(3)
    x = rng.random((2000, 3))
    y = ((x[:, 0] + 0.3 * np.sin(20 * x[:, 0]) > 0.5) ^ (x[:, 1] > 0.9)).astype(float)
    model = boosted_trees.fit(x, y, [direction, 0, 0])
    line = np.full((50, 3), 0.5)
    line[:, 0] = np.linspace(0, 1, 50)
    assert (np.diff(model.score(line)) * direction >= -1e-12).all()
    if direction > 0:
        assert ((model.score(x) > 0.5) == y).mean() > 0.85
    assert boosted_trees.fit(x, np.ones(len(x)), [0, 0, 0]).score(x).min() > 0.9


def test_documents_that_share_an_id_or_have_none_are_kept(spark, workdir):
    """Made-up documents of 20 to 29 words, all different but for one near copy and one repeated row."""
    text = lambda i: " ".join(f"w{i}x{k}" for k in range(20 + i % 10))
    rows = [([None, 7, i][i % 3], text(i), "en", f"s{i % 2}", 0) for i in range(300)]
    extra = [(None, "", "en", "s0", 0), (7, "", "en", "s1", 0), (1000, text(9) + " more", "en", "s0", 0), rows[0]]
    docs = spark.createDataFrame(rows + extra, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.one_of_each_group(spark, docs, workdir)
    near = {text(9), text(9) + " more"}
    found = [r.text for r in kept.collect()]
    assert len(found) == 302 and {t for _, t, *_ in rows} - near < set(found) and len(near & set(found)) == 1
    mixed = [tuple(r) for r in corpus_pipeline.target_mix(spark, docs, workdir).collect()]
    assert set(mixed) <= set(rows + extra) and {None, 7} < {r[0] for r in mixed}
    words = lambda some, source: sum(len(r[1].split()) for r in some if r[3] == source)
    total = sum(words(rows + extra, s) for s in ("s0", "s1"))
    assert abs(words(mixed, "s0") - total / 3) <= 15 and abs(words(mixed, "s1") - total * 2 / 3) <= 15


@pytest.mark.parametrize("name", ["near_copies", "secrets"])
def test_stages_leave_most_texts_where_they_are(spark, workdir, name):
    """Made-up documents without copies; one has a near copy and a made-up secret. As in large tables, joins shuffle."""
    text = lambda i: " ".join(f"w{i}x{k}" for k in range(20))
    rows = [(i, text(i), "en", "s", 0) for i in range(400)] + [(400, text(7) + " password=abcdef123", "en", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{workdir}/documents")
    stored = spark.read.parquet(f"{workdir}/documents")
    before = [[r.doc_id for r in part] for part in stored.rdd.glom().collect()]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = dict(corpus_pipeline.STAGES)[name](spark, stored, workdir)
        after = [[r.doc_id for r in part] for part in found.rdd.glom().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(sum(after, [])) == list(range(401 if name == "secrets" else 400))
    whole = [part for part in after if len(part) > 10]
    assert sum(map(len, whole)) >= 390 and all(any(part == [i for i in b if i in part] for b in before) for part in whole)


def test_parted_rows_by_keys(spark):
    rows = spark.range(1000).select("id", F.xxhash64("id").alias("hash"))
    some, others = key_filter.parted(rows, F.col("hash"), rows.filter("id < 50").select("hash"))
    some, others = {r.id for r in some.collect()}, {r.id for r in others.collect()}
    assert set(range(50)) <= some and len(some) < 60 and some | others == set(range(1000)) and not some & others
