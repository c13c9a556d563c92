"""Classify fetches by their http_status and html columns before parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid pages exceed this length in characters; stubs and most error pages do not.
STUB_PAGE_LENGTH = 1000
# A bot challenge returns this status, or a page that loads this script.
CHALLENGE_STATUS = 202
CHALLENGE_SCRIPT_PATTERN = r"(?i)challenge\.js"

# Sort keys for selecting the earliest or latest fetch.
FETCH_ORDER = ("fetched_at", "fetch_id")

USABLE = "usable"


def is_challenge() -> Column:
    """Return whether the response is a bot challenge instead of the requested page. Never null."""
    challenged = (F.col("http_status") == CHALLENGE_STATUS) | F.col("html").rlike(
        CHALLENGE_SCRIPT_PATTERN
    )
    return F.coalesce(challenged, F.lit(False))


def classify_fetch() -> Column:
    """Return 'usable' or the first failure reason: 'no_response', 'challenge', 'bad_status' or 'too_short'."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "no_response")
        .when(is_challenge(), "challenge")
        .when(status != 200, "bad_status")
        .when(F.length("html") > STUB_PAGE_LENGTH, USABLE)
        .otherwise("too_short")
    )
