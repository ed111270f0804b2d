"""Samples stay bounded, whatever the number of tasks."""

from pyspark.sql import functions as F

from tablesync.llm.sampling import hashed_sample


def test_samples_follow_the_hash_and_stay_bounded(spark):
    rows = spark.range(0, 20000, 1, 40).withColumn("v", F.col("id") * 2)
    found = hashed_sample(rows, "id", 500, 20000)
    assert 400 < len(found) < 600 and list(found.columns) == ["id", "v"]
    assert list(found["id"]) == list(hashed_sample(rows.repartition(3), "id", 500, 20000)["id"])
    assert len(hashed_sample(rows, "id", 30000, 20000)) == 20000
    assert len(hashed_sample(rows.withColumn("id", F.lit(5)), "id", 500, 600)) <= 1000
