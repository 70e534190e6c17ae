"""Lookups into the open ``event_params`` key/value list.

The list is kept as an array of structs rather than converted to a map: keys
may repeat, and a map would either fail or silently keep the last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAMS = "event_params"
SLOTS = ("string_value", "int_value", "double_value")


def event_param(key: str, slot: str, params: str = PARAMS) -> Column:
    """Value slot of the first element whose key equals ``key`` exactly.

    A NULL or empty list, an absent key, or a value held in another slot all
    give NULL. ``F.get`` returns NULL past the end instead of raising.
    """
    matches = F.filter(F.col(params), lambda p: p["key"] == F.lit(key))
    return F.get(matches, 0)["value"][slot]


def param_slot(element: Column) -> Column:
    """Name of the only non-NULL value field of a parameter element.

    'none' when all are NULL and 'multiple' when several are set.
    """
    value = element["value"]
    filled = sum(F.when(value[s].isNotNull(), 1).otherwise(0) for s in SLOTS)
    return (
        F.when(filled == 0, F.lit("none"))
        .when(filled > 1, F.lit("multiple"))
        .when(value["string_value"].isNotNull(), F.lit("string_value"))
        .when(value["int_value"].isNotNull(), F.lit("int_value"))
        .otherwise(F.lit("double_value"))
    )


def repeats_any(keys: list[str], params: str = PARAMS) -> Column:
    """Whether the list holds one of ``keys`` more than once, whatever the values."""
    repeated = F.lit(False)
    for key in keys:
        repeated = repeated | (F.size(F.filter(F.col(params), lambda p: p["key"] == F.lit(key))) > 1)
    return F.coalesce(repeated, F.lit(False))


def repeated_param_keys(params: str = PARAMS) -> Column:
    """Distinct non-NULL keys that occur more than once in the list."""
    keys = F.filter(F.transform(F.col(params), lambda p: p["key"]), lambda k: k.isNotNull())
    return F.array_distinct(
        F.filter(keys, lambda k: F.size(F.filter(keys, lambda o: o == k)) > 1)
    )
