"""Declared schemas written as ``name type, ...`` text, built without a running session."""

from __future__ import annotations

import re

from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType, TimestampType)

_SIMPLE = {"bigint": LongType(), "int": IntegerType(), "string": StringType(), "double": DoubleType(),
           "boolean": BooleanType(), "date": DateType(), "timestamp": TimestampType(),
           "timestamp_ntz": TimestampNTZType()}


def data_type(name: str) -> DataType:
    name = name.strip().lower()
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE[name]


def schema(ddl: str) -> StructType:
    """A nullable ``StructType`` from ``"a bigint, b decimal(18,4), ..."``."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, type_name = part.strip().split(None, 1)
        fields.append(StructField(name, data_type(type_name), True))
    return StructType(fields)
