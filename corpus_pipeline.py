"""Prepare a folder's documents for training, stage by stage.

Each stage takes what the one before has kept, as a table with the columns of ``documents``, and
is written before the next one reads it, so a lost executor costs no more than one stage. The last
stage returns token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import bpe, key_filter, language_id, mixing, ngram_join, secrets
from tablesync.session import new_work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def beside_other_columns(stage: Stage) -> Stage:
    """Let a stage see the columns of ``documents`` alone; all others pass through unchanged, whatever their names."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = {c: f"c{i}" for i, c in enumerate(docs.columns) if c not in COLUMNS}
        if not others:
            return stage(spark, docs, data_dir)
        packed = F.struct(*[F.col(f"`{c}`").alias(name) for c, name in others.items()]).alias("others")
        found = stage(spark, docs.select(*[c for c in docs.columns if c in COLUMNS], packed), data_dir)
        return found.select(*[F.col("others")[others[c]].alias(c) if c in others else F.col(c) for c in docs.columns])

    return run_stage


@beside_other_columns
def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents with a recognised language and note it in ``lang``; texts without letters go.

    Where no document is labelled there is nothing to learn from, and all stay as they are.
    """
    model = language_id.train(docs)
    if not model[0]:
        return docs
    found = language_id.predict(docs, model).filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= 0.5))
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a hash of the whole row: ids can be missing or shared by different documents.

    ``_again`` is a second one. Where rows are taken to be copies both must agree, so that no document is dropped because
    its hash equals another's.
    """
    parts = [part for c in docs.columns for part in (F.col(c).isNull(), F.col(c))]
    return docs.withColumns({"_row": F.xxhash64(*parts), "_again": F.xxhash64(F.lit("again"), *parts)})


@beside_other_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and repeated rows once.

    Most rows are kept and have no equal. They are told by their keys alone, so their texts are not shuffled.
    """
    rows = with_row_key(docs)
    groups = ngram_join.similar_documents(rows, key="_row").groupBy("_row", "component_id").agg(F.count("*").alias("equal")).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.join(rows.select("_row", "doc_id").distinct(), "_row").groupBy("component_id").agg(first.alias("_row")).checkpoint()
    others = groups.join(kept, ["component_id", "_row"], "left_anti").unionByName(groups.filter("equal > 1")).select("_row")
    unclear, alone = key_filter.parted(rows, F.col("_row"), others)
    kept, _ = key_filter.parted(kept.select("_row"), F.col("_row"), others)
    unclear, _ = key_filter.parted(unclear, F.col("_row"), kept)
    repeated = unclear.join(kept, "_row", "left_semi").dropDuplicates(["_row", "_again"])
    return alone.unionByName(repeated).select(docs.columns)


@beside_other_columns
def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep all documents, with a mark in the place of each secret."""
    clean = secrets.redact(secrets.find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@beside_other_columns
def target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their targets."""
    rows = with_row_key(docs)
    copies = (mixing.mix(rows, key="_row").groupBy("_row").agg(F.sum("copies").alias("_copies"), F.count("*").alias("_equal"))
              .filter("_copies > 0").checkpoint())
    taken = rows.join(copies.filter("_equal = 1"), "_row")
    repeated = copies.filter("_equal > 1")
    if not repeated.isEmpty():  # one of the equal rows stands for all of them
        taken = taken.unionByName(rows.join(repeated, "_row").dropDuplicates(["_row", "_again"]))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and a digest of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.encode(docs, path, decoded=True)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each_group),
    ("secrets", without_secrets),
    ("mix", target_mix),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
