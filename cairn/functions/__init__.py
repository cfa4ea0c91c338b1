"""Column expressions shared by every layer of the pipeline."""

from cairn.functions.fingerprint import as_text, fingerprint, fingerprint_of
from cairn.functions.money import exact_sum, rounded_exact_mean, to_units
from cairn.functions.timecols import (
    duration_minutes,
    epoch_seconds,
    month_start,
    wall_date,
)

__all__ = [
    "as_text",
    "fingerprint",
    "fingerprint_of",
    "exact_sum",
    "rounded_exact_mean",
    "to_units",
    "duration_minutes",
    "epoch_seconds",
    "month_start",
    "wall_date",
]
