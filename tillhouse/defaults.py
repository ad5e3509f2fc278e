"""Default business dates for jobs.

Results never depend on the wall clock, so any day can be rerun. Scheduled runs pass their own
dates as keyword arguments, or with ``--set`` on the command line.
"""

from datetime import date, datetime

TODAY = date(2025, 7, 1)
NIGHTLY_TIME = datetime(2025, 7, 1, 2)
FIRST_LOAD_DATE = date(2024, 1, 2)
YEAR_START = date(2025, 1, 1)
LAST_QUARTER_START = date(2025, 4, 1)
LAST_MONTH_START = date(2025, 6, 1)
