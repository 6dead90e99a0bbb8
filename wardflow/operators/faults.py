"""Fault injection for testing the cleaning and lifecycle rules against realistic dirty data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.keys import surrogate_key
from wardflow.functions.rules import DISCHARGE, is_admission
from wardflow.functions.times import add_hours
from wardflow.operators.keyed import earliest_per_key, drop_null_keys
from wardflow.operators.temporal import asof_join
from wardflow.schemas import EVENT

# Fault types, the fraction of events to corrupt, and the invalid values to inject.
FAULTS = (
    "patient_already_in_bed",
    "bed_occupied",
    "discharge_without_admission",
    "future_time",
    "dirty_age",
    "dirty_gender",
)
FAULT_RATE = 0.05
MAX_HOURS_AHEAD = 72
DIRTY_AGES = (-5, 150)
DIRTY_GENDERS = ("M", "F", "Unknown")

# The column that each conflict fault copies from an earlier admission.
_CONFLICT_COLUMN_BY_FAULT = {
    "patient_already_in_bed": "patient_id",
    "bed_occupied": "bed_id",
}

_RATE_RESOLUTION = 1 << 30


def inject_faults(
    events: DataFrame,
    rate: float = FAULT_RATE,
    kinds: Sequence[str] = FAULTS,
    seed: int = 0,
) -> DataFrame:
    """Deduplicate events and inject one of the fault ``kinds`` into about ``rate`` of them.

    The ``fault`` column records the injected kind. All sampling is based on a hash of ``seq`` and
    ``seed``, so results are deterministic across task retries and reruns.
    """
    if not kinds or not set(kinds) <= set(FAULTS):
        raise ValueError(f"kinds must be some of {', '.join(FAULTS)}")

    def hash_bucket(salt: str, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("seq", F.lit(f"{salt} {seed}")), num_buckets).cast(
            "int"
        )

    def sample_from(salt: str, options: Sequence) -> Column:
        return F.get(F.lit(list(options)), hash_bucket(salt, len(options)))

    is_sampled = hash_bucket("hit", _RATE_RESOLUTION) < rate * _RATE_RESOLUTION
    tagged_events = events.select("seq", *EVENT.names).distinct()
    tagged_events = tagged_events.withColumn(
        "fault", F.when(is_sampled, sample_from("kind", kinds))
    )

    overrides_by_fault = {
        **{
            kind: {name: F.coalesce("borrowed", name)}
            for kind, name in _CONFLICT_COLUMN_BY_FAULT.items()
        },
        "discharge_without_admission": {
            "activity_type": F.lit(DISCHARGE),
            "patient_id": _unknown_patient_id(seed),
        },
        "future_time": {
            "activity_time": add_hours(
                "activity_time", hash_bucket("hours", MAX_HOURS_AHEAD) + 1
            )
        },
        "dirty_age": {"age": sample_from("age", DIRTY_AGES)},
        "dirty_gender": {"gender": sample_from("gender", DIRTY_GENDERS)},
    }
    columns = {name: F.col(name) for name in tagged_events.columns}
    for kind, overrides in overrides_by_fault.items():
        for name, value in overrides.items():
            columns[name] = F.when(F.col("fault") == kind, value).otherwise(
                columns[name]
            )
    corrupted_columns = [value.alias(name) for name, value in columns.items()]
    return _with_conflicting_value(tagged_events, events).select(corrupted_columns)


def _with_conflicting_value(tagged_events: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``borrowed``, the patient or bed id of a recent admission, for conflict faults.

    Keeping one admission per second is enough for the as-of join: if any admission precedes an
    event, so does the earliest admission within that same second.
    """
    conflict_structs = [
        F.struct(F.lit(kind).alias("fault"), F.col(name).alias("borrowed"))
        for kind, name in _CONFLICT_COLUMN_BY_FAULT.items()
    ]
    admissions = events.filter(is_admission()).select(
        F.inline(F.array(*conflict_structs)),
        F.col("activity_time").alias("lent_at"),
        F.unix_seconds("activity_time").alias("second"),
    )
    source_admissions = earliest_per_key(
        drop_null_keys(admissions, ["borrowed"]), ["fault", "second"], ["lent_at"]
    ).drop("second")
    is_conflict_fault = F.coalesce(
        F.col("fault").isin(*_CONFLICT_COLUMN_BY_FAULT), F.lit(False)
    )
    conflict_events = asof_join(
        tagged_events.filter(is_conflict_fault),
        source_admissions,
        ["fault"],
        "activity_time",
        "lent_at",
        forward=False,
        inclusive=False,
    )
    return conflict_events.unionByName(
        tagged_events.filter(~is_conflict_fault), allowMissingColumns=True
    )


def _unknown_patient_id(seed: int) -> Column:
    """Derive a UUID-formatted id from the row that matches no existing patient."""
    digest = surrogate_key(F.lit(f"unknown patient {seed}"), "seq", "patient_id")
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
