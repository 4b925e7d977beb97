"""Column-level functions built from Spark's own expressions (no UDFs)."""

from thermolake.functions.time import (
    boundary_diff,
    epoch_day,
    epoch_hour,
    epoch_seconds,
    epoch_to_timestamp,
    minute_index,
)
from thermolake.functions.numeric import cents, truncated_mean

__all__ = [
    "boundary_diff",
    "cents",
    "epoch_day",
    "epoch_hour",
    "epoch_seconds",
    "epoch_to_timestamp",
    "minute_index",
    "truncated_mean",
]
