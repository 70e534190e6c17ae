"""Explicit schemas and readers for the raw exports and the warehouse job log."""

from tidemark.sources.exports import (
    export_path,
    read_daily,
    read_exports,
    read_intraday,
    read_job_log,
    read_raw_exports,
)
from tidemark.sources.schemas import EXPORT_SCHEMA, JOB_LOG_SCHEMA

__all__ = [
    "EXPORT_SCHEMA",
    "JOB_LOG_SCHEMA",
    "export_path",
    "read_daily",
    "read_exports",
    "read_intraday",
    "read_job_log",
    "read_raw_exports",
]
