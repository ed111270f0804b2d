"""Typing source columns to a target schema and finding the first check each row fails.

A Parquet target enforces no constraints, so the checks a database would run on insert are ours:
``cast`` (text that does not type), ``required`` (NULL in a key or NOT NULL column), ``length``
(text over a byte limit), ``check`` (a declared predicate), ``parent`` (no parent row) and ``unique``
(key already present). A row is reported for its first failure in that order. The loader does the last
two with joins; the others are native column expressions evaluated inside one projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DecimalType, IntegralType, StringType, StructType,
                               TimestampNTZType, TimestampType, DateType)

from tablesync.functions.times import parse_wall_time

# Order in which checks are reported; a row carries the first one it fails.
CHECK_ORDER = ("cast", "required", "length", "check", "parent", "unique")

INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


class LoadError(Exception):
    """A load or delete was refused before anything was written."""


class UnknownNameError(LoadError):
    """A table, key or column name does not exist."""


class UnknownOperationError(LoadError):
    """The load mode is not one of the supported operations."""


class NoSharedColumnError(LoadError):
    """Source and target share no column, or a keyed mode has nothing to work with."""


class NoKeyError(LoadError):
    """A keyed operation has no key."""


class DuplicateSourceRowError(LoadError):
    """Two source rows meet one target row in a keyed load."""


class RejectedRowsError(LoadError):
    """A strict load found rows the target cannot take; nothing was written."""

    def __init__(self, check: str, column: str | None, rows: int):
        self.check, self.column, self.rows = check, column, rows
        super().__init__(f"{rows} row(s) fail the {check} check"
                         + (f" on column {column}" if column else "") + "; nothing was written")


@dataclass(frozen=True)
class TargetSpec:
    """What the target table declares: schema, primary key and the checks rows must pass.

    ``text_formats`` gives the pattern for text landing in a timestamp column (default
    ``yyyy-MM-dd``, a day start). ``max_bytes`` limits text columns in UTF-8 bytes. ``checks`` are
    named boolean predicates over the typed row. ``defaults`` fill target-only columns on insert.
    ``parents`` maps a column to the ``(table, column)`` of the store that must hold its value.
    ``unique`` maps the names of further unique keys to their columns; inserts check them along with the primary key.
    ``partition_by`` maps the columns that the stored table is partitioned by to SQL expressions over its key, so a row
    never changes its partition. ``versions`` are columns that say how new a row is: an update by an older one is ignored.
    """

    schema: StructType
    keys: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_bytes: dict = field(default_factory=dict)
    text_formats: dict = field(default_factory=dict)
    checks: dict = field(default_factory=dict)
    defaults: dict = field(default_factory=dict)
    parents: dict = field(default_factory=dict)
    unique: dict = field(default_factory=dict)
    partition_by: dict = field(default_factory=dict)
    versions: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def field(self, name: str):
        return self.schema[name]


def text_to_integer(text: Column, dtype: str = "bigint") -> Column:
    """Optional sign and digits, white space trimmed; NULL when the text does not type."""
    digits = F.regexp_extract(text, INTEGER_TEXT, 1)
    return F.when(text.rlike(INTEGER_TEXT), digits.try_cast(dtype))


def text_to_decimal(text: Column, dtype: DecimalType) -> Column:
    """A number in plain or exponent form, rounded half up to the scale; NULL on overflow."""
    kind = dtype.simpleString()
    written = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)\z", 1)
    exponent = F.when(written != "", F.coalesce(written.try_cast("bigint"), F.when(written.startswith("-"), -1 << 62).otherwise(1 << 62)))
    beyond = F.length(text) + 40  # no digits of the number reach a decimal's range from there
    tiny = (exponent < -beyond) | ((exponent > beyond) & text.rlike(r"^[+-]?[0.]+[eE]"))
    number = F.when(tiny, F.lit(0).cast(kind)).when(exponent > beyond, None).otherwise(text.try_cast(kind))
    return F.when(text.rlike(NUMBER_TEXT), number)


def to_target_type(value: Column, source_type: DataType, target: DataType, pattern: str | None) -> Column:
    """Type one source value for a target column; NULL where it cannot be typed."""
    if source_type == target:
        return value
    if isinstance(source_type, StringType):
        if isinstance(target, IntegralType):
            return text_to_integer(value, target.simpleString())
        if isinstance(target, DecimalType):
            return text_to_decimal(value, target)
        if isinstance(target, TimestampNTZType):
            return parse_wall_time(value, pattern or "yyyy-MM-dd")
        if isinstance(target, (TimestampType, DateType)):
            return parse_wall_time(value, pattern or "yyyy-MM-dd").cast(target)
        return value.try_cast(target.simpleString())
    if isinstance(target, StringType):
        return value.cast("string")
    return value.try_cast(target.simpleString())


def shared_columns(source: DataFrame, spec: TargetSpec) -> list[str]:
    """Target columns that the source also has, matched by lower-case name, in target order."""
    src = {c.lower() for c in source.columns}
    return [c for c in spec.columns if c.lower() in src]


def align_columns(source: DataFrame, spec: TargetSpec, keep: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Project the source onto the shared columns, typed, with cast flags and the raw text.

    Returns the frame and the shared column names. Each shared column ``c`` yields ``c`` (typed),
    ``_raw_c`` (the value as delivered, as text) and ``_bad_c`` (non-null text that failed typing).
    Columns listed in ``keep`` (such as ordering columns) pass through. Source-only columns drop.
    """
    shared = shared_columns(source, spec)
    if not shared:
        raise NoSharedColumnError("source and target share no column")
    by_lower = {c.lower(): c for c in source.columns}
    cols = []
    for name in shared:
        src_name = by_lower[name.lower()]
        raw = F.col(src_name)
        typed = to_target_type(raw, source.schema[src_name].dataType, spec.field(name).dataType, spec.text_formats.get(name))
        cols += [typed.alias(name), raw.cast("string").alias(f"_raw_{name}")]
    cols += [F.col(k) for k in keep or [] if k not in shared]
    # A projection of its own, so that each value is typed once and not again for its flag.
    flags = [(F.col(f"_raw_{name}").isNotNull() & F.col(name).isNull()).alias(f"_bad_{name}") for name in shared]
    return source.select(*cols).select("*", *flags), shared


def first_failure(shared: list[str], spec: TargetSpec, required: tuple[str, ...] | None = None) -> tuple[Column, Column]:
    """(check code, column) of the first failing row-level check, NULLs when the row passes.

    Row-level checks are cast, required, length and the declared checks. ``required`` defaults
    to the key and NOT NULL columns the source supplies.
    """
    req = [c for c in (required if required is not None else (*spec.keys, *spec.required)) if c in shared]
    tests: list[tuple[str, str, Column]] = []
    tests += [("cast", c, F.col(f"_bad_{c}")) for c in shared]
    tests += [("required", c, F.col(c).isNull()) for c in req]
    tests += [("length", c, F.octet_length(F.col(c)) > F.lit(n))
              for c, n in spec.max_bytes.items() if c in shared]
    tests += [("check", name, ~pred) for name, pred in spec.checks.items()]
    code = reduce(lambda acc, t: acc.when(F.coalesce(t[2], F.lit(False)), F.lit(t[0])),
                  tests[1:], F.when(F.coalesce(tests[0][2], F.lit(False)), F.lit(tests[0][0]))) if tests else F.lit(None)
    col = reduce(lambda acc, t: acc.when(F.coalesce(t[2], F.lit(False)), F.lit(t[1])),
                 tests[1:], F.when(F.coalesce(tests[0][2], F.lit(False)), F.lit(tests[0][1]))) if tests else F.lit(None)
    return code.cast("string"), col.cast("string")


def error_message(code: Column, column: Column) -> Column:
    """Human-readable reject reason naming the check and the column."""
    return F.concat(code, F.lit(" check failed on column "), F.coalesce(column, F.lit("?")))
