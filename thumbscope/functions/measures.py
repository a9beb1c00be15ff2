"""Review metrics, buckets and cohort flags shared by all analyses.

Null inputs produce null metrics, and a row with a null cohort flag belongs to neither cohort.
The only exception is length: a review without text has length 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    date_from_unix_date,
    floor,
    length,
    lit,
    try_subtract,
    unix_seconds,
    when,
)

MINUTES_PER_HOUR = 60
SECONDS_PER_DAY = 86_400
MAX_COUNT = 2**63 - 1

# Thresholds and inclusive lower bucket edges used by the studies.
REFUND_WINDOW_MINUTES = 120
PLAYTIME_EDGES = (0, 30, 60, 120, 600, 3000)
LIBRARY_EDGES = (1, 10, 50, 200)
SMALL_LIBRARY_BELOW = 50
BIG_LIBRARY_FROM = 200
SHORT_REVIEW_BELOW = 20
LONG_REVIEW_ABOVE = 200
STOPPED_BELOW_MINUTES = 60
STAYED_ABOVE_MINUTES = 600


def bucket_floor(value: Column, edges: Sequence[int]) -> Column:
    """Return the largest edge <= ``value``, or null if none. ``edges`` must be ascending."""
    return coalesce(*(when(value >= edge, edge) for edge in reversed(edges)))


def bucket_ceiling(value: Column, edges: Sequence[int]) -> Column:
    """Return the smallest edge > ``value``, or null if none. ``edges`` must be ascending."""
    return coalesce(*(when(value < edge, edge) for edge in edges))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def is_created_as_of(as_of: datetime | None) -> Column:
    """Return whether the review was created at or before ``as_of`` (default: now)."""
    return col("timestamp_created") <= (
        current_timestamp() if as_of is None else lit(as_of)
    )


def review_length() -> Column:
    """Return the length of the raw review text in code points."""
    return coalesce(length("review"), lit(0))


def minutes_after_review() -> Column:
    """Return the minutes played after the review was written, clamped to a minimum of 0.

    Analyses use integer minutes and convert to hours as the last step, which keeps ties exact.
    """
    total_playtime = col("playtime_forever")
    playtime_at_review = col("playtime_at_review")
    difference = coalesce(
        try_subtract(total_playtime, playtime_at_review), lit(MAX_COUNT)
    )
    return when(total_playtime > playtime_at_review, difference).when(
        total_playtime <= playtime_at_review, 0
    )


def minutes_to_hours(minutes: Column) -> Column:
    """Convert minutes to hours."""
    return minutes / MINUTES_PER_HOUR


def in_refund_window() -> Column:
    """Return whether the review was written while the game could still be refunded."""
    return col("playtime_at_review") < REFUND_WINDOW_MINUTES


def has_public_profile() -> Column:
    """Return whether the author's profile is public. Private profiles report 0 games owned."""
    return col("num_games_owned") >= 1


def has_big_library() -> Column:
    """Return true for big libraries, false for small public ones and null otherwise."""
    games_owned = col("num_games_owned")
    is_small = has_public_profile() & (games_owned < SMALL_LIBRARY_BELOW)
    return when(games_owned >= BIG_LIBRARY_FROM, True).when(is_small, False)
