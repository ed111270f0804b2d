"""Reloading rejects clears what it loads and nothing else, and can be repeated."""

from pyspark.sql import functions as F

from tablesync.plans.feed import feed_key
from tablesync.plans.positions import PositionsJob
from tablesync.plans.reject_reload import REJECTS, reload_rejects
from tablesync.sources.tables import table_path


def test_a_second_run_loads_nothing(spark, sf01, workdir):
    job = PositionsJob(spark, sf01, "reload", root=workdir)
    job.store.adopt(REJECTS, table_path(sf01, REJECTS))
    stored, rejects = job.positions().count(), job.store.read(REJECTS).count()
    first = {r.tradeselectpositionuid: r for r in reload_rejects(job).collect()}
    loaded = [k for k, r in first.items() if r.outcome == "loaded"]
    assert loaded and len(loaded) < len(first)
    assert job.positions().count() == stored + len(loaded)
    left = job.store.read(REJECTS)
    assert left.count() == rejects - sum(first[k].rejects for k in loaded)
    assert left.where(feed_key().isin(loaded)).count() == 0
    second = {r.tradeselectpositionuid: r for r in reload_rejects(job).collect()}
    assert second == {k: r for k, r in first.items() if r.outcome == "failed"}
    assert job.positions().where(F.col("load_tag") == job.run_id).count() == len(loaded)
