"""Default date parameters for the built-in queries."""

from datetime import date

from salesmart.period import Period

RUN_DATE = date(2024, 11, 29)
RUN_MONTH = "2024-11"
# Models are trained on data before this date and applied to data on or after it.
CUTOFF = date(2024, 9, 1)
HORIZON = Period(date(2024, 12, 4), date(2024, 12, 31))
BUYER_HORIZON = Period(CUTOFF, date(2024, 12, 31))
