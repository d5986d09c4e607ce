"""Default business thresholds and reporting dates. Operators accept overrides as arguments."""

from datetime import UTC, datetime, timedelta

# Feed polling interval. Also the duration assigned to a reading that has no subsequent reading.
POLL_INTERVAL = timedelta(minutes=5)

# Maximum gap between two readings that still counts as continuous observation.
MAX_GAP = timedelta(minutes=15)

# Freshness thresholds: the age of the latest reading at which the check warns or fails.
WARN_AFTER = timedelta(hours=3)
ERROR_AFTER = timedelta(hours=12)

# Length of the priority list, and the minimum observed hours for a station to be ranked.
PRIORITY_LIST_SIZE = 15
MIN_OBSERVED_HOURS = 10

# Reports start when collection reached its normal cadence.
REPORT_START = datetime(2026, 9, 8, 12, tzinfo=UTC)

# Current time for the named queries, fixed for reproducibility. Scheduled runs pass their own.
AS_OF = datetime(2026, 9, 12, 2, tzinfo=UTC)

# The night that moves are planned for. Forecasts are trained on earlier data and evaluated on later data.
PLANNING_TIME = datetime(2026, 9, 11, tzinfo=UTC)

# Fetch-time bounds of two overlapping collector runs: the end of the early run and the start of the late run.
EARLY_RUN_UNTIL = datetime(2026, 9, 12, 1, 50, tzinfo=UTC)
LATE_RUN_FROM = datetime(2026, 9, 12, tzinfo=UTC)

# Cutoff that splits the pending deliveries into two loads.
SECOND_LOAD_FROM = datetime(2026, 9, 12, 1, tzinfo=UTC)

# Maximum distance a rider walks to another station, and a crew transfers bikes, in metres.
WALKING_DISTANCE_M = 500.0
TRANSFER_DISTANCE_M = 2000.0
