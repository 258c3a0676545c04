"""Column expressions shared by the operators; all built-in Spark functions."""

from tidemark.functions.json import (
    json_number,
    json_object,
    json_text,
    json_type,
    utf8_text,
)
from tidemark.functions.numeric import percent_change, threshold_band, valid_number
from tidemark.functions.time import (
    ISO_TIMESTAMP,
    epoch_seconds,
    iso_timestamp,
    truncate_utc,
)

__all__ = [
    "ISO_TIMESTAMP",
    "epoch_seconds",
    "iso_timestamp",
    "json_number",
    "json_object",
    "json_text",
    "json_type",
    "percent_change",
    "threshold_band",
    "truncate_utc",
    "utf8_text",
    "valid_number",
]
