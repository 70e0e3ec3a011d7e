"""Bitmaps for exact distinct date counts, without shuffling one row per date.

Dates are bucketed into *blocks* of 64 that share a weekday. Within a block, a set of dates is a
bigint bitmask with one bit per date. Masks are merged with `bit_or` and counted with `bit_count`,
so a year of an item's sales is shuffled as about ten rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, weekday

BLOCK_KEYS = ["weekday", "block_no"]


def _epoch_week_sql(day: str) -> str:
    """Return SQL for the number of weeks since Monday, 29 December 1969; negative before that."""
    return f"int((unix_date({day}) - weekday({day}) + 3) div 7)"


def block_key_columns(day: str) -> list[Column]:
    """Return the `BLOCK_KEYS` grouping columns for a date. Monday is weekday 0."""
    return [
        weekday(day).alias("weekday"),
        expr(f"shiftright({_epoch_week_sql(day)}, 6) AS block_no"),
    ]


def day_bitmask(day: str) -> Column:
    """Return a bitmask with only the bit for this date's position in its block set."""
    return expr(f"shiftleft(1L, {_epoch_week_sql(day)} & 63)")
