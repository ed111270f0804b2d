"""The operators on texts against plain Python over small rows."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablesync.llm import language_id, mixing, ngram_join, secrets

WORD = re.compile("[^\x20\x09-\x0D]+")
TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.fixture(scope="module")
def tokenizer_dir():
    import os
    return os.environ["TOKENIZER_DIR"]


def same_rows(found, expected):
    assert Counter(found) == Counter(expected)


def test_trigram_queries():
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert secrets.trigram_query("AB(cd|ef)[0-9]+ghi") == [
        [frozenset({"abc", "bcd"}), frozenset({"abe", "bef"})], [frozenset({"ghi"})]]


def test_texts_that_share_a_passage_are_not_clustered(spark, monkeypatch):
    words = np.random.default_rng(5).integers(0, 1 << 40, (81, 100)).astype(str)
    chain = [(i, " ".join([*words[i], *words[i + 1]])) for i in range(80)]  # each text shares half of its words with the next
    chain += [(100, chain[0][1] + " end"), (101, chain[0][1] + " at last")]
    sizes, find = [], ngram_join.connected_components

    def counted(links):
        sizes.append(links.select("a").union(links.select("b")).distinct().count())
        return find(links)

    monkeypatch.setattr(ngram_join, "connected_components", counted)
    found = ngram_join.similar_documents(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert sizes == [3, 3]
    assert {r.doc_id: r.component_id for r in found} == {i: i % 100 if i < 100 else 0 for i, _ in chain}


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(6)
    base = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    sets = [np.unique(np.append(base[:n], rng.integers(0, 1 << 63, extra).astype(np.uint64))) for n in (3, 160, 180, 700, 2900) for extra in (0, 5, 60)]
    words, bounds = ngram_join.sketches(np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets]))))
    a, b = map(np.ravel, np.indices((len(sets), len(sets))))
    least = ngram_join.sketch_distance(words, bounds[:-1], np.diff(bounds), a, b)
    differ = np.array([len(np.setxor1d(sets[i], sets[j])) for i, j in zip(a, b)])
    assert (least <= differ).all() and ((differ - least) % 2 == 0).all()  # shingles that share a bit cancel in twos
    assert (least[differ > 0] > 0).all()


def test_language_is_learned_from_other_documents(spark):
    parts = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "ter", "ein"]}
    rng = np.random.default_rng(1)
    make = lambda lang: " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(30))
    rows = [(i, make(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    model = language_id.train(spark.createDataFrame(rows[:80], "id long, text string, lang string"))
    unseen = spark.createDataFrame([*rows[80:], (900, None, "und"), (901, "123 !!", "und"), (902, "", "und")], "id long, text string, lang string")
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in language_id.predict(unseen, model).collect())


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), [None, "a", "b", "c"][min(3, i % 7)]) for i in range(3000)] + [(9000, None, "a"), (9001, "", "z")]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    again = {r.doc_id: r.taken for r in found.collect()}
    assert again == {r.doc_id: r.taken for r in found.collect()}
    by_source = found.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max(F.col("taken") - 3 * F.col("size")).alias("over")).collect()
    assert all(r.over <= 0 and abs(r.taken - r.target) <= 50 for r in by_source)
    assert abs(sum(r.target for r in by_source) - sum(r.source_size for r in by_source)) < 1e-6


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 100), (None, 0)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, (1, 2, 3), 3.0).collect()}
    assert targets == {"a": 780.0, "b": 30.0, "c": 300.0, None: 0.0}
