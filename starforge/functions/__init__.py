"""Column expressions built only from ``pyspark.sql.functions`` (JVM-side, codegen friendly)."""

from starforge.functions.coerce import plain_number, whole_number
from starforge.functions.timeparts import (
    calendar_fields,
    epoch_ms_to_timestamp,
    extract_day,
    extract_hour,
    extract_month,
    extract_week,
    extract_weekday,
    extract_year,
)

__all__ = [
    "calendar_fields", "epoch_ms_to_timestamp", "extract_day", "extract_hour", "extract_month",
    "extract_week", "extract_weekday", "extract_year", "plain_number", "whole_number",
]
