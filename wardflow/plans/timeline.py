"""Dates used by the plans to replay the snapshot. The jobs receive them as arguments."""

from datetime import UTC, date, datetime

# Date range and as-of timestamp of the snapshot's gold tables.
SNAPSHOT_START_DATE = date(2025, 1, 25)
SNAPSHOT_END_DATE = date(2025, 2, 28)
SNAPSHOT_AS_OF = datetime(2025, 3, 1, tzinfo=UTC)

# Table repairs run one day after the snapshot.
REPAIR_TIME = datetime(2025, 3, 2, tzinfo=UTC)

# The snapshot's last week is held out and forecast from the preceding weeks.
FORECAST_START_DATE = date(2025, 2, 22)

# Silver is loaded into gold either in a single run at the last time, or in one batch per run time.
GOLD_RUN_TIMES = tuple(datetime(2025, 3, day, tzinfo=UTC) for day in (11, 21, 31))
GOLD_RUN_TIME = GOLD_RUN_TIMES[-1]
SILVER_CUTOFFS = GOLD_RUN_TIMES[:-1]

# Bronze is loaded into silver in three batches. The schema gains a new field in the last batch.
BRONZE_CUTOFFS = tuple(datetime(2025, 4, day, tzinfo=UTC) for day in (4, 8))
NEW_FIELD_ADOPTED_AT = BRONZE_CUTOFFS[-1]

# The end-to-end run starts after the last broker message.
END_TO_END_RUN_TIME = datetime(2025, 4, 21, tzinfo=UTC)
