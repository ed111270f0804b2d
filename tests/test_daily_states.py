"""Merges into a table partitioned by day rewrite only the days they have news for."""

from pathlib import Path

from pyspark.sql import functions as F

from tablesync import TableStore
from tablesync.plans.daily_states import TABLE, merge_lines, position_daily_states, start_states
from tablesync.plans.feed import read_feed, read_positions


def files(store):
    """Every file of the table with the time of its last change, by day."""
    found = {}
    for f in Path(store.location(TABLE).removeprefix("file:")).rglob("part-*.parquet"):
        found.setdefault(f.parent.name, set()).add((f.name, f.stat().st_mtime_ns))
    return found


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_portions_in_any_order_give_the_table_of_one_merge(spark, sf001, workdir):
    store = TableStore(spark, workdir)
    start_states(store, read_positions(spark, sf001))
    feed = read_feed(spark, sf001)
    batches = sorted(r[0] for r in feed.select("batch_no").distinct().collect())
    # Late portions first: what they brought must stay when older ones follow.
    for part in (batches[len(batches) // 2:], batches[:len(batches) // 2]):
        merge_lines(store, feed.where(F.col("batch_no").isin(part)))
    expected = rows(position_daily_states(spark, sf001))
    assert rows(store.read(TABLE).drop("from_line", "day")) == expected
    merge_lines(store, feed)
    assert rows(store.read(TABLE).drop("from_line", "day")) == expected


def test_other_days_keep_their_files(spark, sf001, workdir):
    store = TableStore(spark, workdir)
    start_states(store, read_positions(spark, sf001))
    before = files(store)
    key, day = store.read(TABLE).select("tradeselectpositionuid", F.date_format("revaldate", "yyyy-MM-dd")).orderBy("revaldate").first()
    text = "tradeselectpositionuid string, revaldate string, bookmapid string, numlots string, batch_no long, line_no long"
    # Made-up lines: an update, a new pair on a new day, and one that can't be stored, for a day that exists.
    other = sorted(before)[-1].removeprefix("day=")
    lines = [(str(key), day, "77", "1.5", 9, 1), ("12345", "1999-12-31", "78", None, 9, 2), ("12346", other, "x", None, 9, 3)]
    report = merge_lines(store, spark.createDataFrame(lines, text))
    after = files(store)
    assert (report.updated, report.inserted) == (1, 1)
    assert {d for d in after if after[d] != before.get(d)} == {f"day={day}", "day=1999-12-31"}
    assert [r.bookmapid for r in store.read(TABLE).where(F.col("from_batch") == 9).orderBy("revaldate").collect()] == [78, 77]
    assert [r.tradeselectpositionuid for r in store.read("err_positions").collect()] == ["12346"]
