"""Default date parameters for the jobs."""

from datetime import UTC, date, datetime

# Timestamp of the current monthly run.
RUN_TIME = datetime(2026, 4, 1, 3, 0, 0, tzinfo=UTC)

# Exclusive end date of the training period for preprocessing and backtests.
TRAINING_END = date(2025, 7, 1)

# Loans originated before this date are used to train the initial model when the model store is empty.
FIRST_MODEL_END = date(2025, 1, 1)

# Rows that arrived before this date form the base tables; the rest are the incremental batch merged into them.
DELIVERY_START = date(2025, 10, 1)
