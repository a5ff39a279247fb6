"""Default business dates for the built-in jobs."""

from datetime import date, datetime

from tillroll.functions.dates import month_starts

LOAD_TIME = datetime(2026, 1, 5, 2)
SNAPSHOT = date(2023, 10, 1)
SNAPSHOTS = tuple(month_starts(date(2023, 1, 1), date(2023, 12, 1)))
# Start dates of the two quarters before the default snapshot. Each quarter's labels are complete when the next begins.
APRIL, JULY = date(2023, 4, 1), date(2023, 7, 1)
