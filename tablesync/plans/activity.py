"""Reports over exported database activity: sessions, locks, cursors, statements, history, logins.

The exports are sampled snapshots of a two-instance cluster, so every session join also matches
on ``snapshot_id`` and ``inst_id``. Rows exported twice are identical copies and are dropped on
their identifying columns before counting. Statement texts are stored in 64-character pieces and
rebuilt per address or statement with an ordered concatenation.

All joins are equi-joins; AQE picks broadcast or sort-merge at run time from measured sizes and
splits skewed partitions. Ordered reports number their rows without a single-task window
(``tablesync.operators.ordering``).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions.text import concat_ordered, contains_ignore_case
from tablesync.operators.ordering import with_group_position, with_position
from tablesync.sources.tables import read_table

SNAP = ["snapshot_id", "inst_id"]
OPEN_CURSORS = "opened cursors current"
DEFAULT_AS_OF = "2024-04-01 00:00:00"
DEFAULT_SINCE = "2024-03-01 00:00:00"
BAD_PASSWORD = 1017


SESSION_KEY = ["snapshot_id", "inst_id", "sid"]


def sessions(spark: SparkSession, data_dir: str, columns: list[str] | None = None, where=None) -> DataFrame:
    """Session snapshot rows, one per (snapshot, instance, sid), with the named columns.

    A session exported twice is an identical copy, so filtering and projecting before a
    ``distinct`` keeps one row per session while the scan reads only the needed columns and the
    de-duplication is a hash aggregate with partial aggregation.
    """
    df = read_table(spark, data_dir, "session_snapshots")
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*SESSION_KEY, *[c for c in columns if c not in SESSION_KEY])
    return df.distinct()


def pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement text pieces, one per (sql_id, piece) (repeated pieces are identical copies)."""
    return read_table(spark, data_dir, "sql_texts").select("sql_id", "piece", "sql_text", "address").distinct()


def texts_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(address, sql_id, sql_fulltext)``: each statement's pieces joined in piece order."""
    full = concat_ordered(pieces(spark, data_dir), ["address", "sql_id"], "sql_text", ["piece"], "", "sql_fulltext")
    return full


def stat_values(spark: SparkSession, data_dir: str, name: str = OPEN_CURSORS) -> DataFrame:
    """One statistic per session and snapshot: ``(snapshot_id, inst_id, sid, value)``."""
    stats = read_table(spark, data_dir, "session_stats").where(F.col("name") == name)
    return stats.select(*SNAP, "sid", "statistic_no", "value").distinct().select(*SNAP, "sid", "value")


def statement_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statement's full text rebuilt from its pieces, with its address and piece count."""
    p = pieces(spark, data_dir)
    return p.groupBy("sql_id").agg(
        F.min("address").alias("address"),
        F.expr("listagg(sql_text, '') WITHIN GROUP (ORDER BY piece)").alias("sql_fulltext"),
        F.count(F.lit(1)).cast("bigint").alias("pieces"))


def statement_text_search(spark: SparkSession, data_dir: str, needle: str = "position_feed") -> DataFrame:
    """Statements whose full text contains ``needle``, ignoring case, across piece boundaries."""
    full = statement_text(spark, data_dir)
    return full.where(contains_ignore_case(F.col("sql_fulltext"), needle)).select("sql_id", "sql_fulltext")


def running_queries(spark: SparkSession, data_dir: str, user: str = "ETL_BATCH") -> DataFrame:
    """A user's sessions per snapshot with OS process and the text of the running statement."""
    s = sessions(spark, data_dir, ["serial_no", "spid", "program", "username", "machine", "logon_time", "sql_address"], F.col("username") == user)
    t = texts_by_address(spark, data_dir).select(F.col("address").alias("sql_address"), "sql_fulltext")
    return s.join(t, "sql_address").select(*SNAP, "sid", "serial_no", "spid", "program", "username", "machine",
                                           "logon_time", "sql_fulltext")


def _locks(spark: SparkSession, data_dir: str, kind: str = "DML") -> DataFrame:
    return read_table(spark, data_dir, "lock_snapshots").where(F.col("lock_kind") == kind)


def locked_objects(spark: SparkSession, data_dir: str, user: str = "ETL_BATCH", owner: str = "POSDATA",
                   object_name: str | None = None) -> DataFrame:
    """Objects of a schema locked by a user's sessions, with session, process and statement text."""
    locks = _locks(spark, data_dir).where(F.col("owner") == owner)
    if object_name is not None:
        locks = locks.where(F.col("object_name") == object_name)
    locks = (locks.groupBy(*SNAP, F.col("session_id").alias("sid"), "object_id")
             .agg(F.max("object_name").alias("object_name")))
    s = sessions(spark, data_dir, ["serial_no", "spid", "program", "username", "machine", "logon_time", "sql_address"], F.col("username") == user)
    t = texts_by_address(spark, data_dir).select(F.col("address").alias("sql_address"), "sql_fulltext")
    return (locks.join(s, [*SNAP, "sid"]).join(t, "sql_address")
            .select(*SNAP, "sid", "object_id", "object_name", "serial_no", "spid", "program", "username", "machine",
                    "logon_time", "sql_fulltext"))


def open_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions holding uncommitted work, with undo use and transaction start time."""
    cols = ["serial_no", "username", "machine", "status", "lockwait", "txn_used_ublk", "txn_used_urec", "txn_start_time"]
    return (sessions(spark, data_dir, cols, F.col("taddr").isNotNull())
            .select(*SNAP, "sid", "serial_no", "username", "machine", "status", "lockwait",
                    F.col("txn_used_ublk").alias("used_ublk"), F.col("txn_used_urec").alias("used_urec"),
                    F.col("txn_start_time").alias("start_time")))


def table_blockers(spark: SparkSession, data_dir: str, table: str | None = "POSITIONS") -> DataFrame:
    """Sessions locking one table (or any, with ``table=None``) and the ``sid,serial`` to end them.

    A report only: nothing is ended.
    """
    locks = _locks(spark, data_dir)
    if table is not None:
        locks = locks.where(F.col("object_name") == table)
    locks = (locks.groupBy(*SNAP, F.col("session_id").alias("sid"), "object_id")
             .agg(F.max("object_name").alias("object_name"), F.max("owner").alias("owner"),
                  F.max("mode_held").alias("mode_held")))
    s = sessions(spark, data_dir, ["serial_no", "username", "status"])
    return (locks.join(s, [*SNAP, "sid"])
            .select(*SNAP, "sid", "object_id", "object_name", "owner", "serial_no", "username", "status", "mode_held",
                    F.concat_ws(",", F.col("sid").cast("string"), F.col("serial_no").cast("string")).alias("kill_spec")))


def session_cursor_detail(spark: SparkSession, data_dir: str, user: str = "ETL_BATCH") -> DataFrame:
    """Open-cursor count and wait state of a user's active sessions, ranked per snapshot."""
    cols = ["username", "osuser", "command", "status", "machine", "program", "sql_id", "sql_exec_start", "sql_exec_id",
            "module", "action", "blocking_session_status", "wait_class", "wait_time", "seconds_in_wait", "state"]
    s = sessions(spark, data_dir, cols, (F.col("username") == user) & (F.col("status") == "ACTIVE"))
    joined = stat_values(spark, data_dir).withColumnRenamed("value", "num_cursor").join(s, [*SNAP, "sid"])
    detail = joined.select(*SNAP, "sid", "num_cursor", "username", "osuser", "command", "status", "machine", "program",
                           "sql_id", "sql_exec_start", "sql_exec_id", "module", "action", "blocking_session_status",
                           "wait_class", "wait_time", "seconds_in_wait", "state")
    ranked = with_group_position(detail, ["snapshot_id"],
                                 [F.col("num_cursor").desc(), F.col("inst_id").asc(), F.col("sid").asc()], "rank")
    cols = [c for c in detail.columns if c not in ("snapshot_id", "inst_id", "sid")]
    return ranked.select(*SNAP, "sid", "rank", *cols)


def active_user_cursors(spark: SparkSession, data_dir: str, users: tuple = ("ETL_BATCH", "POS_LOADER")) -> DataFrame:
    """Statement text of active sessions of listed users that hold at least one open cursor."""
    s = sessions(spark, data_dir, ["username", "sql_address"],
                 (F.col("status") == "ACTIVE") & F.col("username").isin(*users))
    with_cursor = stat_values(spark, data_dir).where(F.col("value") > 0).select(*SNAP, "sid")
    s = s.join(with_cursor, [*SNAP, "sid"], "left_semi")
    t = texts_by_address(spark, data_dir).select(F.col("address").alias("sql_address"),
                                                 F.col("sql_id").alias("_text_sql_id"), "sql_fulltext")
    return s.join(t, "sql_address").select(*SNAP, "sid", F.col("username").alias("user_name"),
                                           F.col("_text_sql_id").alias("sql_id"),
                                           F.col("sql_fulltext").alias("sql_text"))


def cursors_by_user(spark: SparkSession, data_dir: str, excluded: tuple = ("SYS_MONITOR",)) -> DataFrame:
    """Total open cursors per user over active sessions in each snapshot, ranked per snapshot."""
    s = sessions(spark, data_dir, ["username"], (F.col("status") == "ACTIVE") & F.col("username").isNotNull()
                 & ~F.col("username").isin(*excluded))
    totals = (stat_values(spark, data_dir).join(s, [*SNAP, "sid"])
              .groupBy("snapshot_id", "username").agg(F.sum("value").cast("bigint").alias("total_num_cursor")))
    return with_group_position(totals, ["snapshot_id"],
                               [F.col("total_num_cursor").desc(), F.col("username").asc()], "rank")


def held_ddl_locks(spark: SparkSession, data_dir: str, owner: str = "POSDATA") -> DataFrame:
    """Definition locks held in a schema, except those whose held mode is the string 'Null'.

    ``mode_held <> 'Null'`` follows SQL: a real NULL mode is unknown, so it is left out too.
    """
    return (_locks(spark, data_dir, "DDL").where(F.col("owner") == owner)
            .where(F.col("mode_held") != F.lit("Null")))


def session_keyed_lookup(spark: SparkSession, data_dir: str, sids: tuple = (5700, 4059, 3156),
                         sql_id: str | None = None) -> DataFrame:
    """Sessions by a sid list, or running a given statement (equality and IN lookups)."""
    cond = F.col("sid").isin(*sids)
    if sql_id is not None:
        cond = cond | (F.col("sql_id") == sql_id)
    return (sessions(spark, data_dir, ["serial_no", "username", "status", "sql_id", "program"], cond)
            .select(*SNAP, "sid", "serial_no", "username", "status", "sql_id", "program"))


def blocking_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each waiting session, the session at the head of its blocking chain, and the hops to it.

    Pointer jumping: every waiting session holds a pointer to a session further along its chain,
    the waits to it, and whether the pointer is final (it reaches a session that waits on nobody,
    or a blocker with no row in the snapshot). Each round replaces a pointer that is not final by
    the pointed-to session's own pointer, adding its waits, so the distance doubles and a chain of
    length L resolves in about log2(L) rounds of one equi-join. Pointers still moving once their
    waits exceed the snapshot's session count are in, or lead into, a cycle: their root and hops
    are NULL. Each round is checkpointed to cut the lineage.
    """
    from tablesync.session import checkpoint_root
    checkpoint_root(spark)
    node = ["snapshot_id", "inst_id", "sid"]
    s = sessions(spark, data_dir, ["blocking_instance", "blocking_session"])
    waiting = (s.where(F.col("blocking_session").isNotNull())
               .select(*node, F.col("blocking_instance").alias("p_inst"),
                       F.col("blocking_session").alias("p_sid")))
    sizes = s.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("_size"))
    waiters = waiting.select("snapshot_id", F.col("inst_id").alias("p_inst"), F.col("sid").alias("p_sid"),
                             F.lit(False).alias("final"))
    cur = (waiting.join(waiters, ["snapshot_id", "p_inst", "p_sid"], "left")
           .select(*node, "p_inst", "p_sid", F.lit(1).cast("bigint").alias("hops"),
                   F.coalesce(F.col("final"), F.lit(True)).alias("final"))
           .join(sizes, "snapshot_id")
           .checkpoint(eager=True))
    while True:
        moving = F.col("c.final") == F.lit(False)
        live = moving & (F.col("c.hops") <= F.col("c._size"))
        if cur.where((F.col("final") == F.lit(False)) & (F.col("hops") <= F.col("_size"))).limit(1).count() == 0:
            break
        t = cur.select(F.col("snapshot_id").alias("t_snap"), F.col("inst_id").alias("t_inst"),
                       F.col("sid").alias("t_sid"), F.col("p_inst").alias("t_p_inst"), F.col("p_sid").alias("t_p_sid"),
                       F.col("hops").alias("t_hops"), F.col("final").alias("t_final"))
        j = cur.alias("c").join(t, (F.col("c.snapshot_id") == F.col("t_snap")) & (F.col("c.p_inst") == F.col("t_inst"))
                                & (F.col("c.p_sid") == F.col("t_sid")), "left")
        cur = j.select(*[F.col(f"c.{c}") for c in node],
                       F.when(live, F.col("t_p_inst")).otherwise(F.col("c.p_inst")).alias("p_inst"),
                       F.when(live, F.col("t_p_sid")).otherwise(F.col("c.p_sid")).alias("p_sid"),
                       F.when(live, F.col("c.hops") + F.col("t_hops")).otherwise(F.col("c.hops")).alias("hops"),
                       F.when(live, F.col("t_final")).otherwise(F.col("c.final")).alias("final"),
                       F.col("c._size").alias("_size")).checkpoint(eager=True)
    ok = F.col("final")
    return cur.select(*node, F.when(ok, F.col("p_inst")).alias("root_inst_id"),
                      F.when(ok, F.col("p_sid")).alias("root_sid"),
                      F.when(ok, F.col("hops")).cast("bigint").alias("hops"))


def head_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per head of a wait chain: how many sessions it holds up, for how long, what it locks and runs.

    Sessions that wait in, or on, a cycle have no head and do not count.
    """
    node = ["snapshot_id", "inst_id", "sid"]
    waits = sessions(spark, data_dir, ["seconds_in_wait"])
    heads = (blocking_chain_roots(spark, data_dir).where(F.col("hops").isNotNull()).join(waits, node)
             .groupBy("snapshot_id", F.col("root_inst_id").alias("inst_id"), F.col("root_sid").alias("sid"))
             .agg(F.count(F.lit(1)).alias("waiting_sessions"), F.count_if(F.col("hops") == 1).alias("direct_waiters"),
                  F.max("seconds_in_wait").cast("bigint").alias("longest_wait")))
    named = _locks(spark, data_dir).select(*SNAP, F.col("session_id").alias("sid"),
                                           F.concat_ws(".", "owner", "object_name").alias("name")).distinct()
    locks = concat_ordered(named, node, "name", ["name"], ",", "locked_objects")
    words = read_table(spark, data_dir, "sql_texts").select("sql_id", "piece", "sql_text").distinct()
    texts = concat_ordered(words, ["sql_id"], "sql_text", ["piece"], "", "statement")
    return (heads.join(sessions(spark, data_dir, ["serial_no", "username", "sql_id"]), node, "left")
            .join(locks, node, "left").join(texts, "sql_id", "left")
            .select(*node, "serial_no", "username", "waiting_sessions", "direct_waiters", "longest_wait", "locked_objects",
                    "statement"))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sql_history")


def first_snapshots(history: DataFrame, as_of: str = DEFAULT_AS_OF, lookback_hours: int = 24) -> DataFrame:
    """Per dbid, the least snap_id begun strictly after ``as_of`` minus the look-back, else NULL."""
    start = F.timestamp_add("HOUR", F.lit(-lookback_hours), F.lit(as_of).cast("timestamp_ntz"))
    return history.groupBy("dbid").agg(
        F.min(F.when(F.col("snap_begin_time") > start, F.col("snap_id"))).cast("bigint").alias("first_snap_id"))


def since_first_snapshot(history: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The samples of each database from its first recent snapshot on.

    The bounds (one row for each database) are found first, from two columns, so that Spark can push them into the scan.
    """
    bounds = first_snapshots(history, as_of).where("first_snap_id IS NOT NULL").collect()
    recent = [(F.col("dbid") == b["dbid"]) & (F.col("snap_id") >= b["first_snap_id"]) for b in bounds]
    return history.where(reduce(or_, recent, F.lit(False)))


def first_recent_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                          lookback_hours: int = 24) -> DataFrame:
    """Lowest snapshot id begun within the look-back before ``as_of``, per database."""
    return first_snapshots(_history(spark, data_dir), as_of, lookback_hours)


HISTORY_COLUMNS = ["top_level_sql_id", "sql_id", "instance_number", "session_id", "sql_plan_hash_value",
                   "sql_exec_start", "program", "module", "action", "machine", "username"]


def statement_history(spark: SparkSession, data_dir: str, user: str = "ETL_BATCH", sql_id: str | None = None,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct recent executions by one user since the first snapshot of the look-back, by start."""
    h = _history(spark, data_dir)
    users = read_table(spark, data_dir, "db_users").where(F.col("username") == user).select("user_id", "username")
    rows = since_first_snapshot(h, as_of).join(users, "user_id")
    if sql_id is not None:
        rows = rows.where(F.col("sql_id") == sql_id)
    distinct = rows.select(*HISTORY_COLUMNS).distinct()
    order = [F.col("sql_exec_start").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in HISTORY_COLUMNS
                                                          if c != "sql_exec_start"]
    ranked = with_position(distinct, order, "rank")
    return ranked.select("rank", *HISTORY_COLUMNS)


def distinct_plans(spark: SparkSession, data_dir: str, sql_id: str | None = None) -> DataFrame:
    """Distinct recorded plans per statement with the time each was first seen."""
    h = _history(spark, data_dir).where(F.col("sql_id").isNotNull() & ~F.col("sql_plan_hash_value").eqNullSafe(0))
    if sql_id is not None:
        h = h.where(F.col("sql_id") == sql_id)
    return h.groupBy("dbid", "sql_id", F.col("sql_plan_hash_value").alias("plan_hash_value")).agg(
        F.min("sample_time").alias("first_seen"))


def plan_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plans each statement has used: executions, mean duration, and how much slower than its best plan.

    Durations are summed in whole microseconds, so the means do not depend on the order of the rows.
    """
    plan = ["dbid", "sql_id", "plan_hash_value"]
    samples = _history(spark, data_dir).withColumnRenamed("sql_plan_hash_value", "plan_hash_value").where(
        F.col("sql_id").isNotNull() & F.col("sql_exec_start").isNotNull() & (F.col("plan_hash_value") != 0))
    executions = samples.groupBy(*plan, "instance_number", "sql_exec_start", "sql_exec_id").agg(
        F.min("sample_time").alias("first"), F.max("sample_time").alias("last"))
    plans = executions.groupBy(*plan).agg(
        F.count(F.lit(1)).alias("executions"),
        (F.avg(F.timestamp_diff("MICROSECOND", F.col("sql_exec_start"), F.col("last"))) / 1e6).alias("avg_seconds"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    best = F.min("avg_seconds").over(Window.partitionBy("dbid", "sql_id"))
    return plans.withColumn("slowdown", F.when(best > 0, F.col("avg_seconds") / best))


def slow_statement_investigation(spark: SparkSession, data_dir: str, sql_id: str = "6cckcgdg7qzxk",
                                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """For one statement, per database: first recent snapshot, executions and samples since, plans."""
    h = _history(spark, data_dir)
    mine = h.where(F.col("sql_id") == sql_id).join(first_snapshots(h, as_of), "dbid", "left")
    recent = F.col("first_snap_id").isNotNull() & (F.col("snap_id") >= F.col("first_snap_id"))
    execution = F.struct("instance_number", "session_id", "sql_exec_id", "sql_exec_start")
    return mine.groupBy("dbid").agg(
        F.max("first_snap_id").cast("bigint").alias("first_snap_id"),
        F.count_if(recent).cast("bigint").alias("samples"),
        F.count_distinct(F.when(recent, execution)).cast("bigint").alias("executions"),
        F.count_distinct(F.when(F.col("sql_plan_hash_value") != 0, F.col("sql_plan_hash_value")))
        .cast("bigint").alias("plans"))


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login audit rows, one per session id (a row exported twice is an identical copy)."""
    return read_table(spark, data_dir, "login_audit").distinct()


def failed_logins(spark: SparkSession, data_dir: str, since: str = DEFAULT_SINCE, user: str | None = None) -> DataFrame:
    """Bad-password attempts since a date, for one account or all, newest first."""
    rows = logins(spark, data_dir).where((F.col("timestamp") >= F.lit(since).cast("timestamp_ntz"))
                                         & (F.col("returncode") == BAD_PASSWORD))
    if user is not None:
        rows = rows.where(F.col("username") == user)
    rows = rows.select("sessionid", "os_username", "username", "userhost", "terminal", "timestamp", "returncode")
    ranked = with_position(rows, [F.col("timestamp").desc(), F.col("sessionid").desc()], "position")
    return ranked.select("position", *rows.columns)


def last_login_by_origin(spark: SparkSession, data_dir: str, since: str = DEFAULT_SINCE,
                         user: str | None = None) -> DataFrame:
    """Latest login attempt per OS user, account and host since a date."""
    rows = read_table(spark, data_dir, "login_audit").where(F.col("timestamp") >= F.lit(since).cast("timestamp_ntz"))
    if user is not None:
        rows = rows.where(F.col("username") == user)
    return rows.groupBy("os_username", "username", "userhost").agg(F.max("timestamp").alias("tm"))


def account_status(spark: SparkSession, data_dir: str,
                   users: tuple = ("ETL_BATCH", "POS_LOADER", "RPT_READER")) -> DataFrame:
    """Status, lock date, expiry date and profile of listed accounts."""
    return (read_table(spark, data_dir, "db_users").where(F.col("username").isin(*users))
            .select("username", "account_status", "lock_date", "expiry_date", "profile"))


def account_lockout_report(spark: SparkSession, data_dir: str, window_hours: int = 24) -> DataFrame:
    """Per locked account: bad-password attempts in the day before the lock, and the last origin."""
    accounts = (read_table(spark, data_dir, "db_users")
                .where(F.col("account_status").contains("LOCKED") & F.col("lock_date").isNotNull())
                .select("username", "account_status", "lock_date"))
    audit = logins(spark, data_dir).where(F.col("returncode") == BAD_PASSWORD).select(
        F.upper(F.regexp_replace(F.col("username"), r"^\s+|\s+$", "")).alias("username"),
        "timestamp", "userhost", "sessionid")
    start = F.timestamp_add("HOUR", F.lit(-window_hours), F.col("lock_date"))
    hits = (accounts.join(audit, "username")
            .where((F.col("timestamp") >= start) & (F.col("timestamp") <= F.col("lock_date"))))
    per_account = hits.groupBy("username").agg(
        F.count(F.lit(1)).alias("failures"), F.max("timestamp").alias("last_failure_ts"),
        F.max_by("userhost", F.struct("timestamp", "sessionid")).alias("last_failure_host"))
    return (accounts.join(per_account, "username", "left")
            .select("username", "account_status", "lock_date",
                    F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
                    "last_failure_ts", "last_failure_host"))


# Reference SQL (DuckDB, tables as views under their names) for the reports above, default parameters.
_SESSIONS = "(SELECT DISTINCT * FROM session_snapshots)"
_TEXTS = ("(SELECT address, sql_id, string_agg(sql_text, '' ORDER BY piece) AS sql_fulltext "
          "FROM (SELECT DISTINCT * FROM sql_texts) GROUP BY address, sql_id)")
_CURSORS = ("(SELECT DISTINCT snapshot_id, inst_id, sid, statistic_no, value FROM session_stats "
            "WHERE name = 'opened cursors current')")

STATEMENT_TEXT_SQL = """
SELECT sql_id, min(address) AS address, string_agg(sql_text, '' ORDER BY piece) AS sql_fulltext,
       count(*) AS pieces
FROM (SELECT DISTINCT * FROM sql_texts) GROUP BY sql_id
"""

STATEMENT_TEXT_SEARCH_SQL = f"""
SELECT sql_id, sql_fulltext FROM ({STATEMENT_TEXT_SQL})
WHERE contains(lower(sql_fulltext), lower('position_feed'))
"""

RUNNING_QUERIES_SQL = f"""
SELECT s.snapshot_id, s.inst_id, s.sid, s.serial_no, s.spid, s.program, s.username, s.machine, s.logon_time,
       t.sql_fulltext
FROM {_SESSIONS} s JOIN {_TEXTS} t ON s.sql_address = t.address WHERE s.username = 'ETL_BATCH'
"""

LOCKED_OBJECTS_SQL = f"""
WITH l AS (SELECT snapshot_id, inst_id, session_id AS sid, object_id, max(object_name) AS object_name
           FROM lock_snapshots WHERE lock_kind = 'DML' AND owner = 'POSDATA'
           GROUP BY snapshot_id, inst_id, session_id, object_id)
SELECT l.snapshot_id, l.inst_id, l.sid, l.object_id, l.object_name, s.serial_no, s.spid, s.program, s.username,
       s.machine, s.logon_time, t.sql_fulltext
FROM l JOIN {_SESSIONS} s ON l.snapshot_id = s.snapshot_id AND l.inst_id = s.inst_id AND l.sid = s.sid
JOIN {_TEXTS} t ON s.sql_address = t.address WHERE s.username = 'ETL_BATCH'
"""

OPEN_TRANSACTIONS_SQL = f"""
SELECT snapshot_id, inst_id, sid, serial_no, username, machine, status, lockwait, txn_used_ublk AS used_ublk,
       txn_used_urec AS used_urec, txn_start_time AS start_time
FROM {_SESSIONS} WHERE taddr IS NOT NULL
"""

TABLE_BLOCKERS_SQL = f"""
WITH l AS (SELECT snapshot_id, inst_id, session_id AS sid, object_id, max(object_name) AS object_name,
                  max(owner) AS owner, max(mode_held) AS mode_held
           FROM lock_snapshots WHERE lock_kind = 'DML' AND object_name = 'POSITIONS'
           GROUP BY snapshot_id, inst_id, session_id, object_id)
SELECT l.snapshot_id, l.inst_id, l.sid, l.object_id, l.object_name, l.owner, s.serial_no, s.username, s.status,
       l.mode_held, CAST(l.sid AS VARCHAR) || ',' || CAST(s.serial_no AS VARCHAR) AS kill_spec
FROM l JOIN {_SESSIONS} s ON l.snapshot_id = s.snapshot_id AND l.inst_id = s.inst_id AND l.sid = s.sid
"""

SESSION_CURSOR_DETAIL_SQL = f"""
SELECT s.snapshot_id, s.inst_id, s.sid,
       row_number() OVER (PARTITION BY s.snapshot_id ORDER BY c.value DESC, s.inst_id, s.sid) AS rank,
       c.value AS num_cursor, s.username, s.osuser, s.command, s.status, s.machine, s.program, s.sql_id,
       s.sql_exec_start, s.sql_exec_id, s.module, s.action, s.blocking_session_status, s.wait_class, s.wait_time,
       s.seconds_in_wait, s.state
FROM {_CURSORS} c JOIN {_SESSIONS} s ON c.snapshot_id = s.snapshot_id AND c.inst_id = s.inst_id AND c.sid = s.sid
WHERE s.username = 'ETL_BATCH' AND s.status = 'ACTIVE'
"""

ACTIVE_USER_CURSORS_SQL = f"""
SELECT s.snapshot_id, s.inst_id, s.sid, s.username AS user_name, t.sql_id, t.sql_fulltext AS sql_text
FROM {_SESSIONS} s JOIN {_TEXTS} t ON s.sql_address = t.address
WHERE s.status = 'ACTIVE' AND s.username IN ('ETL_BATCH', 'POS_LOADER')
  AND EXISTS (SELECT 1 FROM {_CURSORS} c WHERE c.snapshot_id = s.snapshot_id AND c.inst_id = s.inst_id
              AND c.sid = s.sid AND c.value > 0)
"""

CURSORS_BY_USER_SQL = f"""
WITH t AS (SELECT s.snapshot_id, s.username, sum(c.value) AS total_num_cursor
           FROM {_CURSORS} c JOIN {_SESSIONS} s
             ON c.snapshot_id = s.snapshot_id AND c.inst_id = s.inst_id AND c.sid = s.sid
           WHERE s.status = 'ACTIVE' AND s.username IS NOT NULL AND s.username NOT IN ('SYS_MONITOR')
           GROUP BY s.snapshot_id, s.username)
SELECT snapshot_id, username, total_num_cursor,
       row_number() OVER (PARTITION BY snapshot_id ORDER BY total_num_cursor DESC, username) AS rank
FROM t
"""

HELD_DDL_LOCKS_SQL = """
SELECT * FROM lock_snapshots WHERE lock_kind = 'DDL' AND owner = 'POSDATA' AND mode_held <> 'Null'
"""

SESSION_KEYED_LOOKUP_SQL = f"""
SELECT snapshot_id, inst_id, sid, serial_no, username, status, sql_id, program FROM {_SESSIONS}
WHERE sid IN (5700, 4059, 3156)
"""

FIRST_RECENT_SNAPSHOT_SQL = """
SELECT dbid, min(snap_id) FILTER (WHERE snap_begin_time > TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 24 HOUR)
       AS first_snap_id
FROM sql_history GROUP BY dbid
"""

STATEMENT_HISTORY_SQL = f"""
WITH f AS ({FIRST_RECENT_SNAPSHOT_SQL}),
d AS (SELECT DISTINCT h.top_level_sql_id, h.sql_id, h.instance_number, h.session_id, h.sql_plan_hash_value,
             h.sql_exec_start, h.program, h.module, h.action, h.machine, u.username
      FROM sql_history h JOIN db_users u ON h.user_id = u.user_id JOIN f ON h.dbid = f.dbid
      WHERE u.username = 'ETL_BATCH' AND h.snap_id >= f.first_snap_id)
SELECT row_number() OVER (ORDER BY sql_exec_start NULLS FIRST, top_level_sql_id NULLS FIRST, sql_id NULLS FIRST,
         instance_number NULLS FIRST, session_id NULLS FIRST, sql_plan_hash_value NULLS FIRST, program NULLS FIRST,
         module NULLS FIRST, action NULLS FIRST, machine NULLS FIRST, username NULLS FIRST) AS rank, *
FROM d
"""

DISTINCT_PLANS_SQL = """
SELECT dbid, sql_id, sql_plan_hash_value AS plan_hash_value, min(sample_time) AS first_seen
FROM sql_history WHERE sql_id IS NOT NULL AND sql_plan_hash_value IS DISTINCT FROM 0 GROUP BY ALL
"""

PLAN_COMPARISON_SQL = """
WITH e AS (SELECT dbid, sql_id, sql_plan_hash_value AS plan, sql_exec_start, min(sample_time) AS a, max(sample_time) AS z
           FROM sql_history WHERE sql_id IS NOT NULL AND sql_exec_start IS NOT NULL AND sql_plan_hash_value <> 0
           GROUP BY dbid, instance_number, sql_id, sql_plan_hash_value, sql_exec_start, sql_exec_id),
p AS (SELECT dbid, sql_id, plan, count(*) AS executions, avg(date_diff('microsecond', sql_exec_start, z)) / 1e6 AS s,
             min(a) AS first_seen, max(z) AS last_seen FROM e GROUP BY dbid, sql_id, plan)
SELECT *, CASE WHEN min(s) OVER w > 0 THEN s / min(s) OVER w END FROM p WINDOW w AS (PARTITION BY dbid, sql_id)
"""

SLOW_STATEMENT_INVESTIGATION_SQL = f"""
WITH f AS ({FIRST_RECENT_SNAPSHOT_SQL}),
m AS (SELECT h.*, f.first_snap_id, (f.first_snap_id IS NOT NULL AND h.snap_id >= f.first_snap_id) AS recent
      FROM sql_history h LEFT JOIN f ON h.dbid = f.dbid WHERE h.sql_id = '6cckcgdg7qzxk')
SELECT dbid, max(first_snap_id) AS first_snap_id, count(*) FILTER (WHERE recent) AS samples,
       count(DISTINCT CASE WHEN recent THEN (instance_number, session_id, sql_exec_id, sql_exec_start) END)
         AS executions,
       count(DISTINCT CASE WHEN sql_plan_hash_value <> 0 THEN sql_plan_hash_value END) AS plans
FROM m GROUP BY dbid
"""

FAILED_LOGINS_SQL = """
WITH l AS (SELECT DISTINCT * FROM login_audit)
SELECT row_number() OVER (ORDER BY "timestamp" DESC, sessionid DESC) AS position, sessionid, os_username, username,
       userhost, terminal, "timestamp", returncode
FROM l WHERE "timestamp" >= TIMESTAMP '2024-03-01 00:00:00' AND returncode = 1017
"""

LAST_LOGIN_BY_ORIGIN_SQL = """
SELECT os_username, username, userhost, max("timestamp") AS tm FROM login_audit
WHERE "timestamp" >= TIMESTAMP '2024-03-01 00:00:00' GROUP BY os_username, username, userhost
"""

ACCOUNT_STATUS_SQL = """
SELECT username, account_status, lock_date, expiry_date, profile FROM db_users
WHERE username IN ('ETL_BATCH', 'POS_LOADER', 'RPT_READER')
"""

ACCOUNT_LOCKOUT_REPORT_SQL = r"""
WITH a AS (SELECT username, account_status, lock_date FROM db_users
           WHERE contains(account_status, 'LOCKED') AND lock_date IS NOT NULL),
l AS (SELECT upper(regexp_replace(username, '^\s+|\s+$', '', 'g')) AS username, "timestamp", userhost, sessionid
      FROM (SELECT DISTINCT * FROM login_audit) WHERE returncode = 1017),
h AS (SELECT a.username, count(*) AS failures, max(l."timestamp") AS last_failure_ts,
             arg_max(l.userhost, (l."timestamp", l.sessionid)) AS last_failure_host
      FROM a JOIN l ON a.username = l.username
      WHERE l."timestamp" BETWEEN a.lock_date - INTERVAL 24 HOUR AND a.lock_date GROUP BY a.username)
SELECT a.username, a.account_status, a.lock_date, coalesce(h.failures, 0) AS failures, h.last_failure_ts,
       h.last_failure_host
FROM a LEFT JOIN h ON a.username = h.username
"""

REFERENCE_SQL = {
    "plan_comparison": PLAN_COMPARISON_SQL,
    "statement_text": STATEMENT_TEXT_SQL,
    "statement_text_search": STATEMENT_TEXT_SEARCH_SQL,
    "running_queries": RUNNING_QUERIES_SQL,
    "locked_objects": LOCKED_OBJECTS_SQL,
    "open_transactions": OPEN_TRANSACTIONS_SQL,
    "table_blockers": TABLE_BLOCKERS_SQL,
    "session_cursor_detail": SESSION_CURSOR_DETAIL_SQL,
    "active_user_cursors": ACTIVE_USER_CURSORS_SQL,
    "cursors_by_user": CURSORS_BY_USER_SQL,
    "held_ddl_locks": HELD_DDL_LOCKS_SQL,
    "session_keyed_lookup": SESSION_KEYED_LOOKUP_SQL,
    "first_recent_snapshot": FIRST_RECENT_SNAPSHOT_SQL,
    "statement_history": STATEMENT_HISTORY_SQL,
    "distinct_plans": DISTINCT_PLANS_SQL,
    "slow_statement_investigation": SLOW_STATEMENT_INVESTIGATION_SQL,
    "failed_logins": FAILED_LOGINS_SQL,
    "last_login_by_origin": LAST_LOGIN_BY_ORIGIN_SQL,
    "account_status": ACCOUNT_STATUS_SQL,
    "account_lockout_report": ACCOUNT_LOCKOUT_REPORT_SQL,
}
