"""Small predicates and derived values the models share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRANTED = "Granted"
DENIED = "Denied"
DIRECT_SOURCE = "(direct)"
DIRECT_MEDIUM = "(none)"


def is_granted(consent: str = "analytics_storage_consent", value: str = GRANTED) -> Column:
    """Consent exactly equal to the granted literal; NULL and variants are not."""
    return F.coalesce(F.col(consent) == F.lit(value), F.lit(False))


def is_direct_pair(source: str = "session_source", medium: str = "session_medium") -> Column:
    """Exactly ``(direct)`` / ``(none)``; NULL counts as not direct."""
    return F.coalesce(
        (F.col(source) == F.lit(DIRECT_SOURCE)) & (F.col(medium) == F.lit(DIRECT_MEDIUM)),
        F.lit(False),
    )


def page_path(location: str = "page_location") -> Column:
    """The URL cut before its first '?' (whole value if none; NULL stays NULL)."""
    return F.substring_index(F.col(location), "?", 1)
