"""Column expressions that turn the raw trip text into typed values."""

from transit_lake.functions.parsing import (
    clock_minutes,
    day_type_code,
    incident_code,
    is_non_blank,
    parse_counter,
    parse_decimal,
    parse_service_date,
    trip_timestamp,
)

__all__ = [
    "clock_minutes",
    "day_type_code",
    "incident_code",
    "is_non_blank",
    "parse_counter",
    "parse_decimal",
    "parse_service_date",
    "trip_timestamp",
]
