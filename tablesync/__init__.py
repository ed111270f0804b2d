"""tablesync: metadata-driven table loading and reconciliation on Spark.

Loads (insert, append, replace, update, merge, equalize) and keyed deletes with reject capture,
load counts and a run log; interval-partitioned reject tables with retention; column jobs for
regex extraction and time-zone normalisation; and reports over exported session, lock,
statement and login snapshots. Everything is expressed with DataFrames and Spark SQL.
"""

from tablesync.operators.load import Loader, LoadReport
from tablesync.operators.validate import TargetSpec
from tablesync.sources.store import TableStore

__all__ = ["Loader", "LoadReport", "TargetSpec", "TableStore"]
