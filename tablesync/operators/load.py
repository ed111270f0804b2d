"""Metadata-driven loads: insert, append, replace, update, merge, equalize, and keyed deletes.

A load reads the target snapshot and a source DataFrame, matches columns by name, types the source
to the target schema, finds the first check each source row fails, and publishes a new target
snapshot. Rejected rows go to a reject table tagged with the run id; with no reject table the load
is strict and a single bad row fails it before anything is written.

Modes (all declared with DataFrame joins, planned by Catalyst):

* ``INSERT`` / ``APPEND``: append the passing rows; a key already in the target, or in an earlier
  inserted row (by ``order_by``), is a ``unique`` reject.
  Further unique keys (``TargetSpec.unique``) are checked with it: a rejected row holds no key.
* ``REPLACE``: validate and stage first, then publish only the new rows as the whole table.
* ``UPDATE``: overwrite the shared non-key columns of matched rows; unmatched source rows are ignored.
* ``MERGE``: update matched rows and insert new keys; of several rows with one new key the first
  (by ``order_by``) is inserted and the rest are ``unique`` rejects.
* ``EQUALIZE``: delete target rows whose key is absent from the (filtered) source, then merge. The
  filter limits only the source, so a filtered equalize deletes every target row outside it, and
  rejected source rows still protect their target rows, which keep their old values.

Matched rows are updated (and counted) whether or not anything changes, and a NULL source value
overwrites the target value. Target-only columns keep their values on update and take
``insert_values`` or the declared defaults on insert. Keys given by the caller replace the primary
key for matching; the primary key stays the table's unique constraint, for inserts and for updates that change
it: such an update is a ``unique`` reject when a stored row has the new key, an earlier source row takes
it, or several target rows would get it. A key given up in the same load does not become free.

A target partitioned by its key (``partition_by``) is read and rewritten only in the partitions that an update or merge
has rows for: Spark replaces those and leaves the files of all others as they are.

Scale: the source is classified and staged once, so the new table, the reject rows and the counts
all see the same rows. The target is joined once, with the staged source, by key; Spark shuffles
both sides on the key (or broadcasts the source when AQE measures it small) and AQE splits a
skewed key's partition. Inserts never rewrite the target: they append files to its snapshot.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablesync.operators.audit import RunLog, utc_now
from tablesync.operators.keys import delete_matching, key_condition, not_in_survivors, prefixed
from tablesync.operators.unique_keys import first_come
from tablesync.operators.validate import (CHECK_ORDER, DuplicateSourceRowError, LoadError, NoKeyError,
                                          NoSharedColumnError, RejectedRowsError, TargetSpec,
                                          UnknownNameError, UnknownOperationError, align_columns,
                                          error_message, first_failure, to_target_type)
from tablesync.sources.partitions import IntervalTables
from tablesync.sources.rejects import route_to_partitions, value_as_text
from tablesync.sources.store import TableStore

MODES = ("INSERT", "APPEND", "REPLACE", "UPDATE", "MERGE", "EQUALIZE")


@dataclass
class LoadReport:
    """What a load did: row counts, the published snapshot and the staged classified source."""

    mode: str
    target: str
    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    rejected: int = 0
    location: str | None = None
    staged: DataFrame | None = field(default=None, repr=False)

    @property
    def added(self) -> int:
        return self.inserted + self.updated

    def as_dict(self) -> dict:
        return {"inserted": self.inserted, "updated": self.updated, "deleted": self.deleted,
                "rejected": self.rejected, "added": self.added}


def parse_mode(operation: str) -> str:
    """The load mode from an operation text: its first word, case-insensitive."""
    words = (operation or "").strip().split()
    mode = words[0].upper() if words else ""
    if mode not in MODES:
        raise UnknownOperationError(f"unknown load operation {operation!r}; expected one of {MODES}")
    return mode


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or text, independent of any zone setting."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def _literal(value, dtype) -> Column:
    if isinstance(value, datetime) or dtype.simpleString() == "timestamp_ntz":
        return ntz_literal(value).cast(dtype)
    return F.lit(value).cast(dtype)


def _check_names(names, spec: TargetSpec, what: str) -> list[str]:
    names = [n.strip() for n in names]
    by_lower = {c.lower(): c for c in spec.columns}
    unknown = [n for n in names if n.lower() not in by_lower]
    if unknown:
        raise UnknownNameError(f"unknown {what} column(s) {unknown}")
    return [by_lower[n.lower()] for n in names]


class Loader:
    """Runs loads and deletes against tables of a store, logging to a run log when given one."""

    def __init__(self, store: TableStore, run_log: RunLog | None = None, reject_tables: IntervalTables | None = None):
        self.store = store
        self.run_log = run_log
        self.reject_tables = reject_tables  # where reject tables are kept, if not in the store

    # ------------------------------------------------------------------ helpers
    def insert_rows(self, df: DataFrame, spec: TargetSpec, insert_values: dict, prefix: str = "", keep: tuple[str, ...] = ()) -> DataFrame:
        """Project typed rows to the target schema, and ``keep``; target-only columns take insert values/defaults."""
        cols = []
        for f in spec.schema.fields:
            if prefix + f.name in df.columns:
                cols.append(F.col(prefix + f.name).cast(f.dataType).alias(f.name))
            elif f.name in insert_values:
                cols.append(_literal(insert_values[f.name], f.dataType).alias(f.name))
            elif f.name in spec.defaults:
                cols.append(_literal(spec.defaults[f.name], f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        return df.select(*cols, *keep)

    def reject_rows(self, staged: DataFrame, spec: TargetSpec, shared: list[str], insert_values: dict,
                     run_id: int, entry_ts, keep: tuple[str, ...] = ()) -> DataFrame:
        """Rejected source rows in the reject layout: error fields, offered values as text, time; and ``keep``."""
        cols = [F.col("_err").alias("err_code"), error_message(F.col("_err"), F.col("_err_col")).alias("err_message"),
                F.lit(None).cast("string").alias("err_key"), F.col("_op").alias("err_op"),
                F.lit(run_id).cast("bigint").alias("err_tag")]
        for f in spec.schema.fields:
            if f.name in shared:
                cols.append(F.col(f"_raw_{f.name}").alias(f.name))
            else:
                default = insert_values.get(f.name, spec.defaults.get(f.name))
                val = value_as_text(_literal(default, f.dataType), f.dataType) if default is not None else F.lit(None)
                cols.append(F.when(F.col("_op") == "I", val).cast("string").alias(f.name))
        cols.append(ntz_literal(entry_ts).alias("entry_ts"))
        return staged.where(F.col("_action") == "reject").select(*cols, *keep)

    @staticmethod
    def _row_counts() -> tuple[dict, list[Column]]:
        """Per-row count expressions: rows by action and by first failure, and each failure's column."""
        reject = F.col("_action") == "reject"
        sums = {"inserted": F.col("_action") == "insert", "updated": F.col("_action") == "update",
                "rejected": reject, **{f"err_{c}": reject & (F.col("_err") == c) for c in CHECK_ORDER}}
        mins = {f"col_{c}": F.when(reject & (F.col("_err") == c), F.col("_err_col")) for c in CHECK_ORDER}
        per_row = [F.count_if(e).alias(n) for n, e in sums.items()] + [F.min(e).alias(n) for n, e in mins.items()]
        return sums, per_row

    def _stage_counted(self, name: str, rows: DataFrame, dup_keys: list[str] | None = None) -> tuple[DataFrame, dict]:
        """Stage the classified rows and count them by action and first failure.

        Without ``dup_keys`` the counts are taken while the rows are written (an ``Observation``),
        so no second pass reads them. With ``dup_keys`` one job over the staged rows also finds
        whether two source rows share a key that meets a target row: rows are first summed per
        key (partial aggregation), then over all keys.
        """
        sums, per_row = self._row_counts()
        if not dup_keys:
            obs = Observation(f"counts_{name}_{uuid.uuid4().hex[:8]}")
            staged = self.store.stage(name, rows.observe(obs, *per_row))
            got = obs.get
            return staged, {n: (got.get(n) or 0) if n in sums else got.get(n) for n in [*sums, *[
                f"col_{c}" for c in CHECK_ORDER]]}
        staged = self.store.stage(name, rows)
        per_key = staged.groupBy(*dup_keys).agg(*per_row, F.count(F.lit(1)).alias("_n"),
                                               F.max((F.col("_op") == "U").cast("int")).alias("_hit"))
        mins = [f"col_{c}" for c in CHECK_ORDER]
        row = per_key.groupBy().agg(*[F.sum(n).cast("bigint").alias(n) for n in sums],
                                    *[F.min(n).alias(n) for n in mins],
                                    F.max(F.when((F.col("_n") > 1) & (F.col("_hit") == 1), 1).otherwise(0))
                                    .alias("_dup")).collect()[0].asDict()
        return staged, {k: (v or 0) if k in sums else v for k, v in row.items()}

    @staticmethod
    def _slim(classified: DataFrame, shared: list[str]) -> DataFrame:
        """Drop per-column cast flags and keep the delivered text only on rejected rows."""
        keep = []
        for c in classified.columns:
            if c.startswith("_bad_"):
                continue
            if c.startswith("_raw_"):
                keep.append(F.when(F.col("_action") == "reject", F.col(c)).alias(c))
            else:
                keep.append(F.col(c))
        return classified.select(*keep)

    def _write_rejects(self, reject_table: str | None, rejects: DataFrame) -> None:
        if reject_table and self.reject_tables:
            self.reject_tables.append(reject_table, rejects)
        elif reject_table:
            self.store.append(reject_table, route_to_partitions(rejects), partition_by=["hi"])

    def _log_begin(self, action: str) -> None:
        if self.run_log:
            self.run_log.begin_action(action)

    def _log_end(self, comment: str) -> None:
        if self.run_log:
            self.run_log.end_action(comment)

    @staticmethod
    def _partitioned(rows: DataFrame, spec: TargetSpec) -> DataFrame:
        return rows.withColumns({name: F.expr(e) for name, e in spec.partition_by.items()})

    def _in_partitions(self, table: DataFrame, rows: DataFrame, spec: TargetSpec) -> DataFrame:
        """The part of ``table`` in the partitions of ``rows``.

        Their values are collected (there are no more of them than partitions), so Spark lists and reads no other folders.
        """
        names = list(spec.partition_by)
        found = self._partitioned(rows, spec).select(*names).distinct().collect()
        wanted = [reduce(and_, [F.col(n).eqNullSafe(F.lit(r[n])) for n in names]) for r in found]
        if len(names) == 1 and all(r[0] is not None for r in found):
            return table.where(F.col(names[0]).isin([r[0] for r in found]))
        return table.where(reduce(or_, wanted, F.lit(False)))

    # ------------------------------------------------------------------ loads
    def add_data(self, operation: str, target: str, source: DataFrame, spec: TargetSpec, *,
                 keys: list[str] | None = None, where: str | Column | None = None, hint: str | None = None,
                 order_by: list[str] | None = None, reject_table: str | None = None, run_id: int = 0,
                 load_ts: datetime | str | None = None, insert_values: dict | None = None,
                 source_unique: bool = False, source_name: str = "source") -> LoadReport:
        """Load ``source`` into store table ``target`` by ``operation``; see the module docstring.

        ``where`` filters the source (a SQL predicate or Column, the same in every mode); ``hint``
        is a Spark join hint for the source where a keyed load joins it to the target; ``order_by``
        fixes the order in which source rows are offered (for ``unique`` checks); ``reject_table`` receives rejects, and without it the load
        is strict. ``source_unique`` declares that no two source rows share a key; it skips the
        check that two source rows meet one target row and the first-copy check on new keys.
        """
        mode = parse_mode(operation)
        if mode == "APPEND":
            mode = "INSERT"
        depth = self.run_log.depth if self.run_log else 0
        self._log_begin(f"Adding data: {source_name} -> {target}")
        try:
            report = self._add_data(mode, target, source, spec, keys, where, hint, order_by or [], reject_table,
                                    run_id, load_ts, dict(insert_values or {}), source_unique)
        except Exception as exc:
            if self.run_log:
                self.run_log.end_actions(f"ERR-{type(exc).__name__}: {exc}", depth)
            raise
        self._log_end(f"{report.added} rows added; {report.rejected} errors found")
        return report

    def prepare(self, source: DataFrame, spec: TargetSpec, mode: str, order_by: list[str] | None = None,
                where: str | Column | None = None, number_copies: bool = True) -> tuple[DataFrame, list[str]]:
        """Filter, align and type the source; add ``_err`` / ``_err_col`` for row-level checks.

        With ``number_copies`` each row gets a distinct ``_copy`` id that breaks ties between
        copies of one line (rows equal in ``order_by``), so the unique check can take exactly one
        of them. The id is a row position computed inside each task, with no shuffle, so a line
        repeated in a third of the source costs no more than any other; callers stage the rows
        before using the id twice, which fixes it once even if a task is rerun.
        """
        pk = list(spec.keys)
        order_by = list(order_by or [])
        q = source
        if where is not None:
            q = q.where(where)
        q = q.withColumn("_copy", F.monotonically_increasing_id() if number_copies else F.lit(1).cast("bigint"))
        aligned, shared = align_columns(q, spec, keep=order_by + ["_copy"])
        code, col = first_failure(shared, spec, required=tuple(c for c in (*pk, *spec.required) if c in shared))
        return self._parent_check(aligned.withColumn("_err", code).withColumn("_err_col", col), spec, shared), shared

    def _parent_check(self, rows: DataFrame, spec: TargetSpec, shared: list[str]) -> DataFrame:
        """Mark ``parent`` rejects: passing rows with a value that its parent table does not hold.

        The parent's distinct values are staged, so that a value shared by many rows can be split.
        """
        for column, (table, parent_column) in spec.parents.items():
            if column not in shared:
                continue
            values = self.store.read(table).select(F.col(parent_column).alias("_parent")).where("_parent IS NOT NULL").distinct()
            values = self.store.stage(f"parents_{table}", values)
            rows = rows.join(values, F.col(column) == F.col("_parent"), "left")
            orphan = F.col("_err").isNull() & F.col(column).isNotNull() & F.col("_parent").isNull()
            rows = (rows.withColumn("_err_col", F.when(orphan, F.lit(column)).otherwise(F.col("_err_col")))
                    .withColumn("_err", F.when(orphan, F.lit("parent")).otherwise(F.col("_err"))).drop("_parent"))
        return rows

    def classify_insert(self, target: DataFrame | None, source: DataFrame, spec: TargetSpec,
                        order_by: list[str] | None = None, where: str | Column | None = None, name: str = "insert") -> tuple[DataFrame, list[str]]:
        """Source rows of an insert with ``_action`` ``insert`` or ``reject`` and the first failure.

        ``target`` is the table as it stands (None when it starts empty, as in a replace).
        """
        pk = list(spec.keys)
        aligned, shared = self.prepare(source, spec, "INSERT", order_by, where)
        if not set(pk) <= set(shared):
            raise NoKeyError(f"source lacks primary key column(s) {pk}")
        # The typed rows feed both the first-row-per-key aggregate and the join back to it. Staging
        # them reads and types the source once and fixes the copy ids, so both sides agree.
        order = list(order_by or []) + ["_copy"]
        if spec.unique:
            aligned = self.store.stage(f"{name}_typed", aligned.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
            keys = {"primary": tuple(pk), **spec.unique}
            refused = first_come(self.store, aligned.where("_err IS NULL"), target, keys)
            columns = F.create_map(*[F.lit(x) for n, c in keys.items() for x in (n, ",".join(c))])
            classified = (aligned.join(refused, "_at", "left").withColumn("_err_col", F.coalesce("_err_col", columns[F.col("_clash")]))
                          .withColumn("_err", F.coalesce("_err", F.when(F.col("_clash").isNotNull(), "unique"))))
        else:
            aligned = self.store.stage(f"{name}_typed", aligned)
            classified = self._unique_check(aligned, target, pk, order, F.lit(True))
        classified = (classified.withColumn("_op", F.lit("I"))
                      .withColumn("_action", F.when(F.col("_err").isNull(), "insert").otherwise("reject")))
        return classified, shared

    def _add_data(self, mode, target, source, spec, keys, where, hint, order_by, reject_table, run_id,
                  load_ts, insert_values, source_unique) -> LoadReport:
        try:
            t = self.store.read(target)
        except KeyError as exc:
            raise UnknownNameError(str(exc)) from exc
        pk = list(spec.keys)
        keys = _check_names(keys, spec, "key") if keys else pk
        entry_ts = load_ts if load_ts is not None else utc_now()
        if mode in ("INSERT", "REPLACE"):
            classified, shared = self.classify_insert(t if mode == "INSERT" else None, source, spec, order_by,
                                                      where, name=f"{target}_{mode.lower()}")
            staged, counts = self._stage_counted(f"{target}_{mode.lower()}", self._slim(classified, shared))
            if reject_table is None and counts["rejected"]:
                self._raise_first(counts)
            self._write_rejects(reject_table, self.reject_rows(staged, spec, shared, insert_values, run_id, entry_ts))
            new_rows = self.insert_rows(staged.where(F.col("_action") == "insert"), spec, insert_values)
            publish = self.store.append if mode == "INSERT" else self.store.overwrite
            location = publish(target, self._partitioned(new_rows, spec), list(spec.partition_by))
            return LoadReport(mode, target, inserted=counts["inserted"], rejected=counts["rejected"],
                              location=location, staged=staged)
        # Copy ids order the inserts of new keys, so the first copy of a key is kept; a source
        # declared unique on the key it is matched by needs none.
        number_copies = list(keys) != pk or (mode != "UPDATE" and not source_unique)
        aligned, shared = self.prepare(source, spec, mode, order_by, where, number_copies=number_copies)
        order = list(order_by) + ["_copy"]
        # The source says which target rows take part and is then joined to them: read and type it once.
        aligned = self.store.stage(f"{target}_{mode.lower()}_typed", aligned)
        return self._keyed(mode, target, t, aligned, shared, spec, keys, pk, order, reject_table, run_id,
                           entry_ts, insert_values, source_unique, hint)

    def _unique_check(self, rows: DataFrame, target: DataFrame | None, pk: list[str], order: list[str],
                      offered: Column) -> DataFrame:
        """Mark ``unique`` rejects: offered rows whose key is in the target or in an earlier offered row.

        The first passing row per key is found with a grouped ``min`` (partially aggregated before
        the shuffle, so a hot key costs one row per task). One staged row per key says which row that
        is and whether the target has the key; the offered rows meet it in a plain join, which Spark
        splits where a key is hot. All other rows go past the join. The target's keys are first
        reduced to those offered, so a small source is broadcast and the target is not shuffled.
        """
        passing = F.col("_err").isNull() & offered
        firsts = rows.where(passing).groupBy(*pk).agg(F.min(F.struct(*order)).alias("_first"))
        if target is not None:
            present = target.select(*pk).join(firsts.select(*pk), pk, "left_semi").distinct().withColumn("_in_target", F.lit(True))
            firsts = firsts.join(present, pk, "left")
        else:
            firsts = firsts.withColumn("_in_target", F.lit(False))
        firsts = self.store.stage("first_rows", firsts)
        offers = rows.where(passing).join(firsts, pk, "left")
        dup = F.coalesce(F.col("_in_target"), F.lit(False)) | (F.struct(*order) != F.col("_first"))
        offers = (offers.withColumn("_err", F.when(dup, F.lit("unique")))
                  .withColumn("_err_col", F.when(dup, F.lit(",".join(pk)))).select(*rows.columns))
        return offers.unionByName(rows.where(~passing))

    def _raise_first(self, counts: dict) -> None:
        for c in CHECK_ORDER:
            if counts.get(f"err_{c}"):
                raise RejectedRowsError(c, counts.get(f"col_{c}"), counts["rejected"])

    def _keyed(self, mode, target, t, aligned, shared, spec, keys, pk, order, reject_table, run_id, entry_ts,
               insert_values, source_unique, hint=None) -> LoadReport:
        if not set(keys) <= set(shared):
            raise NoKeyError(f"source lacks key column(s) {sorted(set(keys) - set(shared))}")
        set_cols = [c for c in shared if c not in keys]
        if mode == "UPDATE" and not set_cols:
            raise NoSharedColumnError("UPDATE needs a shared non-key column")
        null_safe = keys != pk
        rekeys = bool(set(pk) & set(set_cols))  # updates write the primary key
        if rekeys and not set(pk) <= set(shared):
            raise NoKeyError(f"source has only a part of the primary key {pk}")
        pairs = [(k, "_t_" + k) for k in keys]
        part = bool(spec.partition_by) and mode in ("UPDATE", "MERGE") and not null_safe
        if part:
            t = self._in_partitions(t, aligned, spec)
        versions = [v for v in spec.versions if v in shared] if not null_safe else []
        # Only target rows that a source row could meet take part, so a small source is broadcast.
        wanted = prefixed(aligned.select(*keys).distinct(), "_q_")
        near = t.join(wanted, key_condition(t, wanted, [(k, "_q_" + k) for k in keys], null_safe), "left_semi")
        tkeys = near.select(*keys, *versions)
        if rekeys:
            tkeys = near.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.min(F.struct(*pk)).alias("_pk"))
        elif null_safe:
            tkeys = tkeys.distinct()
        tk = prefixed(tkeys, "_t_").withColumn("_matched", F.lit(True))
        rows = aligned.join(tk, key_condition(aligned, tk, pairs, null_safe), "left").drop(*[p[1] for p in pairs])
        matched = F.coalesce(F.col("_matched"), F.lit(False))
        moved = F.lit(False)
        if rekeys:
            several = matched & F.col("_err").isNull() & (F.col("_t__rows") > 1)
            rows = (rows.withColumn("_err_col", F.when(several, F.lit(",".join(pk))).otherwise(F.col("_err_col")))
                    .withColumn("_err", F.when(several, F.lit("unique")).otherwise(F.col("_err")))
                    .withColumn("_moved", matched & ~F.struct(*pk).eqNullSafe(F.col("_t__pk"))).drop("_t__rows", "_t__pk"))
            moved = F.col("_moved")
        if versions:
            older = matched & (F.struct(*["_t_" + v for v in versions]) > F.struct(*versions))
            rows = rows.withColumn("_older", older).drop(*["_t_" + v for v in versions])
        passing = F.col("_err").isNull()
        if mode == "UPDATE":
            action = F.when(~matched, "ignore").when(passing, "update").otherwise("reject")
        elif not set_cols:
            action = F.when(matched, "ignore").when(passing, "insert").otherwise("reject")
        else:
            action = F.when(passing, F.when(matched, "update").otherwise("insert")).otherwise("reject")
        if versions:
            action = F.when(F.col("_older") & passing, "ignore").otherwise(action)
        rows = (rows.withColumn("_op", F.when(matched, "U").otherwise("I"))
                .withColumn("_action", action)).drop("_older")
        if (mode != "UPDATE" or rekeys) and set(pk) <= set(shared) and (keys != pk or not source_unique):
            # New rows meet no target row when matched by the primary key, so only earlier
            # inserted copies can clash with them. Staging fixes the copy ids.
            rows = self.store.stage(f"{target}_{mode.lower()}_matched", rows)
            rows = self._unique_check(rows, t if keys != pk else None, pk, order, (F.col("_action") == "insert") | moved)
            rows = rows.withColumn("_action", F.when(F.col("_err").isNotNull() & (F.col("_action") != "ignore"), "reject")
                                   .otherwise(F.col("_action")))
        staged, counts = self._stage_counted(f"{target}_{mode.lower()}", self._slim(rows.drop("_matched", "_moved"), shared),
                                             None if source_unique else keys)
        if counts.get("_dup"):
            raise DuplicateSourceRowError("two source rows meet one target row")
        if reject_table is None and counts["rejected"]:
            self._raise_first(counts)

        base = self._in_partitions(t, staged.where("_action IN ('insert', 'update')"), spec) if part else t
        if mode == "EQUALIZE" and null_safe:
            base = not_in_survivors(t, staged.select(*keys), keys)
        if mode == "EQUALIZE":
            # Equalize keeps every target row that any source row (even a rejected one) meets. One
            # row per source key carries that and the key's update values (at most one update row
            # per key, by the duplicate check), so a key repeated in a third of the source is
            # collapsed by partial aggregation before the join instead of landing in one task.
            is_upd = F.col("_action") == "update"
            agg = [F.max(is_upd.cast("int")).alias("_upd")]
            if set_cols:
                agg.append(F.first(F.when(is_upd, F.struct(*set_cols)), ignorenulls=True).alias("_u"))
            per_key = staged.groupBy(*keys).agg(*agg)
            s_rows = per_key.select(*keys, *[F.col("_u")[c].alias(c) for c in set_cols],
                                    F.when(F.col("_upd") == 1, "update").otherwise("keep").alias("_action"))
        else:
            s_rows = staged.where(F.col("_action") == "update").select(*keys, *set_cols, "_action")
        s = prefixed(s_rows, "_s_")
        if hint:
            s = s.hint(hint)
        j = base.join(s, key_condition(base, s, [(k, "_s_" + k) for k in keys], null_safe), "left")
        present = F.col("_s__action").isNotNull()
        upd = F.coalesce(F.col("_s__action") == "update", F.lit(False))
        obs = Observation(f"load_{target}_{uuid.uuid4().hex[:8]}")
        # The source side has one row per key, so every kept target row appears once in the join.
        j = j.observe(obs, F.count_if(~present).alias("unmatched"), F.count_if(upd).alias("updated"),
                      F.count(F.lit(1)).alias("kept"))
        if mode == "EQUALIZE" and not null_safe:
            j = j.where(present)
        new_cols = [F.when(upd, F.col("_s_" + f.name)).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name)
                    if f.name in set_cols else F.col(f.name) for f in spec.schema.fields]
        table = j.select(*new_cols)
        if mode != "UPDATE":
            table = table.unionByName(self.insert_rows(staged.where(F.col("_action") == "insert"), spec, insert_values))
        self._write_rejects(reject_table, self.reject_rows(staged, spec, shared, insert_values, run_id, entry_ts))
        if mode == "EQUALIZE":
            self._log_begin(f"Deleting extra data from {target}")
        publish = self.store.replace_partitions if part else self.store.overwrite
        location = publish(target, self._partitioned(table, spec), list(spec.partition_by))
        metrics = obs.get
        deleted = 0
        if mode == "EQUALIZE":
            # Without NULL-safe keys the unmatched rows are the deleted ones; with them the NOT IN
            # survivors were joined, and the snapshot's row count (from Parquet footers) less the
            # survivors is what was deleted.
            deleted = metrics["unmatched"] if not null_safe else t.count() - metrics["kept"]
            self._log_end(f"{deleted} rows deleted")
        return LoadReport(mode, target, inserted=counts["inserted"], updated=metrics["updated"], deleted=deleted,
                          rejected=counts["rejected"], location=location, staged=staged)

    # ------------------------------------------------------------------ deletes
    def delete_data(self, target: str, source: DataFrame, spec: TargetSpec, *, keys: list[str] | None = None,
                    where: str | Column | None = None, not_in: bool = False, source_name: str = "source",
                    source_keys_nullable: bool = True, target_keys_nullable: bool = True) -> LoadReport:
        """Delete target rows whose key is ``IN`` (or ``NOT IN``) the filtered source's keys.

        Deletes follow SQL: with ``IN`` a NULL key matches nothing; with ``NOT IN`` a NULL in the
        source protects every row it could equal, and an empty source deletes every row. Callers
        that know a side's keys hold no NULL say so, which saves a scan for its NULL patterns.
        """
        self._log_begin(f"Deleting data: {target} {'NOT IN' if not_in else 'IN'} {source_name}")
        try:
            report = self._delete(target, source, spec, keys, where, not_in, source_keys_nullable,
                                  target_keys_nullable)
        except Exception as exc:
            if self.run_log:
                self.run_log.end_action(f"ERR-{type(exc).__name__}: {exc}")
            raise
        self._log_end(f"{report.deleted} rows deleted")
        return report

    def _delete(self, target, source, spec, keys, where, not_in, source_keys_nullable,
                target_keys_nullable) -> LoadReport:
        try:
            t = self.store.read(target)
        except KeyError as exc:
            raise UnknownNameError(str(exc)) from exc
        keys = _check_names(keys, spec, "key") if keys else list(spec.keys)
        if not keys:
            raise NoKeyError("delete needs a key")
        q = source.where(where) if where is not None else source
        by_lower = {c.lower(): c for c in q.columns}
        missing = [k for k in keys if k.lower() not in by_lower]
        if missing:
            raise NoKeyError(f"source lacks key column(s) {missing}")
        skeys = q.select(*[to_target_type(F.col(by_lower[k.lower()]), q.schema[by_lower[k.lower()]].dataType,
                                          spec.field(k).dataType, spec.text_formats.get(k)).alias(k) for k in keys])
        if not_in:
            survivors = not_in_survivors(t, skeys, keys, target_keys_nullable=target_keys_nullable,
                                         source_keys_nullable=source_keys_nullable)
        else:
            survivors = delete_matching(t, skeys, keys)
        location = self.store.overwrite(target, survivors)
        # Both counts read immutable snapshots (row counts come from the Parquet footers' row groups).
        deleted = t.count() - self.store.read(target).count()
        return LoadReport("DELETE", target, deleted=deleted, location=location)
