"""Default run parameters: the year-end reporting run for 2024.

Every job accepts these as arguments; the defaults describe the standard
close-of-year run made on 1 January 2025 at noon.
"""

from datetime import date, datetime

AS_OF = datetime(2025, 1, 1, 12, 0, 0)
REPORT_YEAR = 2024
YEAR_START = date(2024, 1, 1)
YEAR_END = date(2024, 12, 31)
INACTIVE_MONTHS = 9
RECENT_MONTHS = 3
ELIGIBLE_SINCE = datetime(2005, 1, 1)
LAST_RUN = datetime(2024, 10, 1)
OPEN_WINDOW_DAYS = 30
RECURRING_ACCOUNT = "primary"
SYNC_CUTOFF = datetime(2024, 7, 1)
PAST_MOMENT = datetime(2024, 1, 1)
MONTHLY_RUNS = [datetime(2024, month, 1) for month in range(1, 13)] + [datetime(2025, 1, 1)]
PAGE_SIZE = 1000
