"""Column expressions for filtering and weighting events relevant to the flower trade."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRADUATION = "졸업식"

# A graduation day's count is its number of ceremonies, while other events have a count of about 1. The
# threshold selects busy graduation days, and the weights scale both event types to the same chart axis.
MIN_GRADUATIONS = 100
GRADUATION_WEIGHT = 5
OTHER_EVENT_WEIGHT = 5000


def is_graduation_day() -> Column:
    """Check for an exact match on the graduation label; spelling variants count as other events."""
    return F.col("event_name") == GRADUATION


def is_significant_event(min_graduations: int = MIN_GRADUATIONS) -> Column:
    """Match any named event except graduation days with fewer than ``min_graduations`` ceremonies."""
    meets_threshold = F.col("event_count") >= min_graduations
    return F.col("event_name").isNotNull() & (~is_graduation_day() | meets_threshold)


def weighted_event_count(
    graduation_weight: int = GRADUATION_WEIGHT, other_weight: int = OTHER_EVENT_WEIGHT
) -> Column:
    return F.col("event_count") * F.when(
        is_graduation_day(), graduation_weight
    ).otherwise(other_weight)
