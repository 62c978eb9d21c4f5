"""Column expressions used across the jobs; all run inside Spark's codegen."""

from taxilens.functions.boroughs import borough_code, borough_name
from taxilens.functions.calendar import (
    day_code,
    day_name,
    iso_timestamp,
    slot_code,
    slot_name,
    whole_hours_between,
)
from taxilens.functions.money import (
    cap_outliers,
    estimate_fare,
    prediction_band,
    round2,
    truncate_amount,
    truncate2,
)

__all__ = [
    "borough_code",
    "borough_name",
    "cap_outliers",
    "day_code",
    "day_name",
    "estimate_fare",
    "iso_timestamp",
    "prediction_band",
    "round2",
    "slot_code",
    "slot_name",
    "truncate2",
    "truncate_amount",
    "whole_hours_between",
]
