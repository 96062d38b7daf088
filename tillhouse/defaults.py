"""Default run timestamp and reference dates for the named queries.

Jobs take the time as an argument instead of reading the system clock, so reruns are deterministic.
"""

from datetime import datetime, timedelta

RUN_START = datetime(2025, 1, 1, 2)
AS_OF = RUN_START.date()

# Models are trained on sales before the cutoff and evaluated on the holdout period that follows.
HORIZON_DAYS = 90
MODEL_CUTOFF = AS_OF - timedelta(days=HORIZON_DAYS)
