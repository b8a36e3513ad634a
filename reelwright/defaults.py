"""Default business dates and thresholds, which callers can override.

Jobs never read the system clock, so reruns are reproducible. These dates correspond to the 2024
year-end close.
"""

from datetime import date, datetime
from decimal import Decimal

MID_YEAR_CUTOFF = datetime(2024, 7, 1)
YEAR_END_CUTOFF = datetime(2025, 1, 1)
REWARDS_DATE = date(2025, 1, 15)
RUN_TIME = datetime(2025, 2, 15)

MODEL_CUTOFF = datetime(2024, 10, 1)
FORECAST_START = date(2024, 12, 1)

# Films with a running time below this threshold are classified as short.
SHORT_FILM_MINUTES = 60

# To earn a reward, the payment count and total must both exceed these in one calendar month.
REWARD_MIN_PURCHASES = 2
REWARD_MIN_AMOUNT = Decimal("8.97")
