"""Parameters for the preconfigured runs, based on the shop's 2019 year-end close."""

from datetime import date, datetime

from orderloom.operators.scope import Scope

NOW = datetime(2020, 1, 1)
TODAY = date(2019, 12, 31)

REPORT_PERIOD = Scope(date(2018, 3, 15), date(2019, 11, 20))
LAST_TWO_YEARS = Scope(date(2018, 1, 1), TODAY)
WHOLE_HISTORY = Scope()

LAST_QUARTER = (datetime(2019, 10, 1), datetime(2019, 12, 31))
