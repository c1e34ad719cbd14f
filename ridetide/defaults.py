"""Default parameters for queries that run against an archive directory.

The values match the sample history, which covers 2025-10-20 to 2025-11-09 and is followed by one
day of landed documents. Scheduled jobs take their as-of time from the CLI or the system clock.
"""

from datetime import datetime, timezone

HOME_PARKS = (
    "Quillmarrow Gardens",
    "Brinewhistle Pier",
    "Ombervale Studios",
    "Tansyfell Wilds",
)
HOME_PARK = HOME_PARKS[0]

HISTORY_END = datetime(2025, 11, 10, tzinfo=timezone.utc)
LANDING_MIDDAY = datetime(2025, 11, 10, 12, tzinfo=timezone.utc)
LANDING_EVENING = datetime(2025, 11, 10, 18, tzinfo=timezone.utc)
LANDING_END = datetime(2025, 11, 11, tzinfo=timezone.utc)
FORECAST_BOARD_AS_OF = datetime(2025, 11, 9, 17, 30, tzinfo=timezone.utc)

# Local midnights bounding the weekend when daylight saving time (DST) ends.
WEEKEND_START = datetime(2025, 11, 1, 4, tzinfo=timezone.utc)
WEEKEND_END = datetime(2025, 11, 3, 5, tzinfo=timezone.utc)

# Train/test split: train on the first two weeks and test on the third.
TRAINING_END = datetime(2025, 11, 3, 5, tzinfo=timezone.utc)
