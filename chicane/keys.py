"""Key columns for events, sessions and competitors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_KEY = ["series_id", "season", "round_no"]
SESSION_KEY = [*EVENT_KEY, "session_code"]
EVENT_DRIVER_KEY = [*EVENT_KEY, "abbreviation"]
EVENT_CAR_KEY = [*EVENT_KEY, "driver_number"]

# Scores and entry sheets are keyed by event code instead of season and round number.
EVENT_CODE_KEY = ["series_id", "event_code"]

# For rows read from exported files, lists the columns missing from the source file.
MISSING_COLUMNS_COL = "absent_columns"

QUALIFYING = "Q"
RACE = "R"
TABLE_KINDS = ["results", "laps", "weather"]


def event_code() -> Column:
    """Build the code that identifies an event within its series, such as ``2024_7``."""
    return F.concat_ws("_", "season", "round_no").alias("event_code")


def in_session(*codes: str) -> Column:
    """Return a predicate matching rows with any of the given session codes."""
    return F.col("session_code").isin(*codes)
