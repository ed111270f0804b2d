"""The run log: one row per load run, and begin/end rows for each nested action within it.

A run is opened, actions begin and end (nesting like a stack), and the run is closed with its
result. Logging does nothing while no run is open; a second open or close is ignored; an end
closes the latest open action. On failure every open action is closed with the error text, not
only the innermost one.

The run's row is written to ``load_runs`` when the run opens and again, with result and end time, when
it closes, so a run that is killed stays visible as unfinished. Each opened run has a partition of its
own (``entry``), so closing one rewrites no other. Action rows are buffered on the driver (a handful
per run) and appended to ``load_actions`` when the run closes or on ``flush``.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.sources.store import TableStore

RUNS_SCHEMA = ("run_id bigint, name string, description string, operation string, source_name string, "
               "target_name string, key_list string, filter_text string, result string, "
               "start_ts timestamp_ntz, end_ts timestamp_ntz")
ACTIONS_SCHEMA = ("run_id bigint, seq bigint, app string, step string, action string, comment string, "
                  "start_ts timestamp_ntz, end_ts timestamp_ntz")


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def log_rows(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """Rows of the log in one task, which needs no Python worker.

    They travel as one text literal, so that the plan of a run with thousands of actions is no larger than that of any other.
    """
    if not rows:
        return spark.createDataFrame([], columns)
    fields = [c.split() for c in columns.split(", ")]
    text = lambda v: v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, datetime) else v if v is None else str(v)
    items = F.lit(json.dumps([{name: text(v) for v, (name, _) in zip(row, fields)} for row in rows]))
    kind = f"array<struct<{', '.join(f'{name}: string' for name, _ in fields)}>>"
    return (spark.range(0, 1, 1, 1).select(F.inline(F.from_json(items, kind, {"mode": "FAILFAST"})))
            .select(*[F.col(name).cast(kind).alias(name) for name, kind in fields]))


class RunLog:
    """Buffered writer of run and action rows for one run at a time."""

    def __init__(self, store: TableStore, runs_table: str = "load_runs", actions_table: str = "load_actions",
                 app: str = "tablesync", clock: Callable[[], datetime] = utc_now):
        self.store, self.runs_table, self.actions_table = store, runs_table, actions_table
        self.app, self.clock = app, clock
        self.run: dict | None = None
        self._stack: list[tuple[str, datetime]] = []
        self._actions: list[tuple] = []
        self._seq = 0

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    @property
    def run_id(self) -> int | None:
        return self.run["run_id"] if self.run else None

    def open_run(self, run_id: int, name: str, description: str | None = None, **attrs) -> int:
        """Open a run; ignored while another run is open."""
        if self.run is not None:
            return self.run["run_id"]
        self.run = {"run_id": run_id, "name": name, "description": description, "operation": None,
                    "source_name": None, "target_name": None, "key_list": None, "filter_text": None,
                    "result": None, "start_ts": self.clock(), "end_ts": None}
        self.run.update({k: v for k, v in attrs.items() if k in self.run})
        self._seq = 0
        self._entry = uuid.uuid4().hex
        self._write_run()
        return run_id

    def _write_run(self) -> None:
        cols = [c.split()[0] for c in RUNS_SCHEMA.split(", ")]
        frame = log_rows(self.spark, [(*[self.run[c] for c in cols], self._entry)], f"{RUNS_SCHEMA}, entry string")
        self.store.replace_partitions(self.runs_table, frame, ["entry"])

    def write_line(self, action: str, comment: str) -> None:
        """Log something that takes no time of its own as a single row with equal start and end."""
        if self.run is not None:
            now = self.clock()
            self._row(action, comment, now, now)

    def _row(self, action: str, comment: str, start: datetime, end: datetime | None) -> None:
        self._seq += 1
        step = self.run["name"]
        self._actions.append((self.run["run_id"], self._seq, self.app, step, action, comment, start, end))

    def begin_action(self, action: str, comment: str = "Started", start: datetime | None = None) -> None:
        """Open an action that begins now, or began at ``start``."""
        if self.run is None:
            return
        start = start or self.clock()
        self._stack.append((action, start))
        self._row(action, comment, start, None)

    def end_action(self, comment: str = "Done") -> None:
        """Close the latest open action with an end row repeating its start time."""
        if self.run is None or not self._stack:
            return
        action, start = self._stack.pop()
        self._row(action, comment, start, max(self.clock(), start))

    @property
    def depth(self) -> int:
        """How many actions are open."""
        return len(self._stack)

    def end_actions(self, comment: str, depth: int = 0) -> None:
        """Close the latest open actions until ``depth`` are left."""
        while len(self._stack) > depth:
            self.end_action(comment)

    def fail(self, error: str) -> None:
        """Close every open action with the error text, then close the run as failed."""
        if self.run is None:
            return
        self.end_actions(error)
        self.close_run(f"Failed: {error}")

    def close_run(self, result: str = "Successfully completed") -> None:
        """Close the run with its result and append its rows; ignored when no run is open."""
        if self.run is None:
            return
        while self._stack:
            self.end_action("Done")
        self.run["result"] = result
        self.run["end_ts"] = max(self.clock(), self.run["start_ts"])
        self.flush(close=True)

    def actions_frame(self) -> DataFrame:
        return log_rows(self.spark, self._actions, ACTIONS_SCHEMA)

    def flush(self, close: bool = False) -> None:
        """Append buffered action rows (and the run row when closing) to the store."""
        if self._actions:
            self.store.append(self.actions_table, self.actions_frame())
            self._actions = []
        if close and self.run is not None:
            self._write_run()
            self.run = None
