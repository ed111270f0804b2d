"""Where time goes and what stands out: nested actions of load runs, the busiest statements, runs of failed logins.

One run, database or account may hold a large share of all rows. Sequences are therefore followed over sorted slices
(``tablesync.operators.ordering``) and not in one window for each of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.operators.ordering import running_min, running_sum, with_neighbours
from tablesync.plans.activity import BAD_PASSWORD, logins, pieces
from tablesync.plans.runlog import actions
from tablesync.sources.tables import read_table


def nested_actions(rows: DataFrame) -> DataFrame:
    """Pair the begin and end rows of each run's actions and find the action around each.

    An end row closes the latest open action and is ignored if there is none. An action is known by ``run_id``, ``depth`` and
    ``nth``, its number among the run's actions at that depth; ``around`` is the number of the one that it lies in.
    ``us`` is its time, NULL while it is open.
    """
    is_end = F.col("end_ts").isNotNull()
    step = F.when(is_end, -1).otherwise(1)
    rows = running_sum(rows.select("run_id", "seq", "action", "start_ts", "end_ts"), ["run_id"], ["seq"], step, "_sum")
    # Ends without an action to close push the sum to a new low, which then counts as no open action.
    rows = running_min(rows, ["run_id"], ["seq"], F.col("_sum") - step, "_low").where(~is_end | (F.col("_sum") >= F.col("_low")))
    rows = rows.withColumn("depth", F.col("_sum") - F.col("_low") + is_end.cast("int"))
    # A row looks for the latest action begun at its own depth (an end row) or at the depth above (a begin row).
    looks = F.when(is_end, F.array(F.struct("depth", F.lit(0).alias("begins")))).otherwise(
        F.array(F.struct("depth", F.lit(1).alias("begins")), F.struct((F.col("depth") - 1).alias("depth"), F.lit(0).alias("begins"))))
    looks = rows.withColumn("l", F.explode(looks)).select("run_id", "seq", "action", "start_ts", "end_ts", "l.*")
    found = running_sum(looks, ["run_id", "depth"], ["seq"], F.col("begins"), "nth").checkpoint()
    begun = found.where("begins = 1").select("run_id", "depth", "nth", "action", "seq")
    outer = found.where("begins = 0 AND end_ts IS NULL").select("run_id", "seq", F.col("nth").alias("around"))
    ended = found.where("end_ts IS NOT NULL").select("run_id", "depth", "nth", F.timestamp_diff("MICROSECOND", "start_ts", "end_ts").alias("us"))
    return begun.join(outer, ["run_id", "seq"]).join(ended, ["run_id", "depth", "nth"], "left").drop("seq")


def action_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each path of nested actions: its runs and calls, its time, and the time not spent in inner actions."""
    found = nested_actions(actions(spark, data_dir)).checkpoint()
    deepest = found.agg(F.max("depth")).first()[0] or 0
    levels = []
    for depth in range(1, deepest + 1):
        level = found.where(F.col("depth") == depth)
        if levels:
            above = levels[-1].select("run_id", F.col("nth").alias("around"), F.col("path").alias("_above"))
            level = level.join(above, ["run_id", "around"]).withColumn("path", F.concat_ws(" > ", "_above", "action")).drop("_above")
        else:
            level = level.withColumn("path", F.col("action"))
        levels.append(level.select("run_id", "depth", "nth", "us", "path").checkpoint())
    if not levels:
        return spark.createDataFrame([], "path string, runs bigint, calls bigint, total_us bigint, self_us bigint")
    inner = found.groupBy("run_id", (F.col("depth") - 1).alias("depth"), F.col("around").alias("nth")).agg(F.sum("us").alias("inner"))
    closed = reduce(DataFrame.unionByName, levels).where("us IS NOT NULL").join(inner, ["run_id", "depth", "nth"], "left")
    return closed.groupBy("path").agg(F.count_distinct("run_id").alias("runs"), F.count("*").alias("calls"), F.sum("us").alias("total_us"),
                                      F.sum(F.col("us") - F.coalesce("inner", F.lit(0))).alias("self_us"))


def busiest_statements(spark: SparkSession, data_dir: str, best: int = 10) -> DataFrame:
    """The statements with the most samples of each database and day, with their share, text and rank the day before.

    A rank follows from how many statements have more samples. They are counted by number of samples first, so that no
    window holds all statements of a day.
    """
    sample = ["dbid", "instance_number", "session_id", "sample_time", "sql_id"]
    group = ["dbid", "day"]
    counts = (read_table(spark, data_dir, "sql_history").select(*sample).distinct()
              .groupBy("dbid", F.to_date("sample_time").alias("day"), "sql_id").agg(F.count("*").alias("samples")).checkpoint())
    totals = counts.groupBy(*group).agg(F.sum("samples").alias("_all"))
    named = counts.where("sql_id IS NOT NULL")
    more = Window.partitionBy(*group).orderBy(F.desc("samples")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = named.groupBy(*group, "samples").agg(F.count("*").alias("_n")).select(
        *group, "samples", (F.coalesce(F.sum("_n").over(more), F.lit(0)) + 1).alias("rnk"))
    ranked = named.join(ranks, [*group, "samples"])
    top = ranked.where(F.col("rnk") <= best).join(totals, group)
    before = ranked.select("dbid", F.date_add("day", 1).alias("day"), "sql_id", F.col("rnk").alias("previous_rnk"))
    texts = (pieces(spark, data_dir).join(top.select("sql_id").distinct(), "sql_id", "left_semi")
             .groupBy("sql_id").agg(F.expr("listagg(sql_text, '') WITHIN GROUP (ORDER BY piece)").alias("statement")))
    return (top.join(before, [*group, "sql_id"], "left").join(texts, "sql_id", "left")
            .select("dbid", "day", "sql_id", "rnk", "samples", (F.col("samples") / F.col("_all")).alias("share"), "previous_rnk", "statement"))


def login_failure_streaks(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Series of bad-password attempts on an account, each within ``minutes`` of the one before, and what came next."""
    account = F.upper(F.regexp_replace("username", r"^\s+|\s+$", ""))
    rows = (logins(spark, data_dir).select(account.alias("account"), "timestamp", "sessionid", "returncode", "userhost")
            .where("account <> ''"))
    rows = with_neighbours(rows, ["account"], ["timestamp", "sessionid"], ["timestamp", "returncode"])
    soon = lambda earlier, later: later <= earlier + F.make_dt_interval(mins=F.lit(minutes))
    goes_on = (F.col("previous.returncode") == BAD_PASSWORD) & soon(F.col("previous.timestamp"), F.col("timestamp"))
    failures = rows.where(F.col("returncode") == BAD_PASSWORD)
    begins = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    then = F.when(soon(F.col("timestamp"), F.col("next.timestamp")), F.col("next.returncode"))
    failures = running_sum(failures.withColumn("_then", then), ["account"], ["timestamp", "sessionid"], begins, "_streak")
    place = F.struct("timestamp", "sessionid")
    return (failures.groupBy("account", "_streak")
            .agg(F.min(place)["sessionid"].alias("first_sessionid"), F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"),
                 F.count("*").alias("failures"), F.count_distinct("userhost").alias("hosts"), F.max_by("_then", place).cast("bigint").alias("next_returncode"))
            .select("first_sessionid", "account", "started", "ended", "failures", "hosts", "next_returncode"))


BUSIEST_STATEMENTS_SQL = """
WITH s AS (SELECT DISTINCT dbid, instance_number, session_id, sample_time, sql_id FROM sql_history),
c AS (SELECT dbid, CAST(sample_time AS DATE) AS day, sql_id, count(*) AS samples FROM s GROUP BY ALL),
t AS (SELECT dbid, day, sum(samples) AS total FROM c GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY dbid, day ORDER BY samples DESC) AS rnk FROM c WHERE sql_id IS NOT NULL),
x AS (SELECT sql_id, string_agg(sql_text, '' ORDER BY piece) AS statement FROM (SELECT DISTINCT sql_id, piece, sql_text FROM sql_texts) GROUP BY sql_id)
SELECT r.dbid, r.day, r.sql_id, r.rnk, r.samples, r.samples / t.total, p.rnk, x.statement
FROM r JOIN t USING (dbid, day) LEFT JOIN r p ON p.dbid = r.dbid AND p.day = r.day - 1 AND p.sql_id = r.sql_id LEFT JOIN x ON x.sql_id = r.sql_id
WHERE r.rnk <= 10
"""

LOGIN_FAILURE_STREAKS_SQL = r"""
WITH l AS (SELECT upper(regexp_replace(username, '^\s+|\s+$', '', 'g')) AS account, * FROM (SELECT DISTINCT * FROM login_audit)),
n AS (SELECT *, lag(returncode) OVER w AS pr, lag("timestamp") OVER w AS pt, lead(returncode) OVER w AS nr, lead("timestamp") OVER w AS nt
      FROM l WHERE account <> '' WINDOW w AS (PARTITION BY account ORDER BY "timestamp", sessionid)),
f AS (SELECT *, sum(CASE WHEN pr = 1017 AND "timestamp" <= pt + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                OVER (PARTITION BY account ORDER BY "timestamp", sessionid) AS streak FROM n WHERE returncode = 1017)
SELECT arg_min(sessionid, ("timestamp", sessionid)), account, min("timestamp"), max("timestamp"), count(*), count(DISTINCT userhost),
       arg_max(struct_pack(v := CASE WHEN nt <= "timestamp" + INTERVAL 30 MINUTE THEN nr END), ("timestamp", sessionid)).v
FROM f GROUP BY account, streak
"""

REFERENCE_SQL = {"busiest_statements": BUSIEST_STATEMENTS_SQL, "login_failure_streaks": LOGIN_FAILURE_STREAKS_SQL}
