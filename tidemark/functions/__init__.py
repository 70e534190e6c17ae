"""Column expressions used across the jobs. All are built-in Spark functions,
so they run in the JVM and stay inside whole-stage code generation where Spark
allows it; none is a Python UDF."""

from tidemark.functions.dates import (
    date_literal,
    hour_start,
    parse_yyyymmdd,
    shard_of,
    ts_literal,
    utc_date,
)
from tidemark.functions.params import event_param, param_slot, repeated_param_keys
from tidemark.functions.predicates import is_direct_pair, is_granted, page_path

__all__ = [
    "date_literal",
    "event_param",
    "hour_start",
    "is_direct_pair",
    "is_granted",
    "page_path",
    "param_slot",
    "parse_yyyymmdd",
    "repeated_param_keys",
    "shard_of",
    "ts_literal",
    "utc_date",
]
