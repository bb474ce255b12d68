"""Default query dates for the April 2026 load."""

from datetime import date

QUARTER_END = date(2026, 3, 31)
EXTRACT_DATE = date(2026, 4, 1)
CHANGE_DATE = date(2026, 4, 16)
FIRST_DAY_WITH_CHANNEL = date(2026, 4, 16)
AS_OF = date(2026, 4, 30)
