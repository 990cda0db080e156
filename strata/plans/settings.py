"""Default report parameters.

Reports take these as keyword arguments; the defaults describe the reporting
span of the landed extracts (business dates 2023-01-01 .. 2024-12-31).
"""

import datetime as dt

SPAN_START = dt.date(2023, 1, 1)
SPAN_END = dt.date(2024, 12, 31)
AS_OF = dt.date(2024, 12, 31)
TARGET_CURRENCIES = ["EUR", "USD"]
DEFAULT_CLIENT = "100"
