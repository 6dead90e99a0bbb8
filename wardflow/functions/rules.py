"""Business rules shared by cleaning, the stay lifecycle and reporting."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two activity types that open and close a stay. They are matched exactly.
ADMISSION = "Admission"
DISCHARGE = "Discharge"

# Accepted spellings (case-insensitive) for each standard gender value.
GENDER_SPELLINGS = {"Male": ("M", "MALE"), "Female": ("F", "FEMALE")}
UNKNOWN_GENDER = "Unknown"

# Valid age range, inclusive.
MIN_AGE = 1
MAX_AGE = 110

# Watermark delay for streaming events, and the threshold at which a stay becomes an overstay.
ALLOWED_LATENESS_SECONDS = 600
OVERSTAY_HOURS = 50


def is_admission() -> Column:
    return F.col("activity_type") == ADMISSION


def is_discharge() -> Column:
    return F.col("activity_type") == DISCHARGE


def standard_gender(gender: Column) -> Column:
    """Normalize to ``Male`` or ``Female``; null and unrecognized values become ``Unknown``."""
    matches = [
        F.when(gender.rlike(rf"(?i)\A({'|'.join(spellings)})\z"), standard)
        for standard, spellings in GENDER_SPELLINGS.items()
    ]
    return F.coalesce(*matches, F.lit(UNKNOWN_GENDER))


def is_unknown_gender(gender: Column) -> Column:
    return standard_gender(gender) == UNKNOWN_GENDER


def is_invalid_age(
    age: Column, min_age: int = MIN_AGE, max_age: int = MAX_AGE
) -> Column:
    """Return whether ``age`` is out of range, or null if it is null."""
    return ~age.between(min_age, max_age)


def age_decade(age: Column) -> Column:
    """Round a valid age down to a multiple of ten; return null otherwise."""
    return F.when(~is_invalid_age(age), age - age % 10)


def is_valid_stay_length(hours: Column) -> Column:
    """Return whether a length of stay is finite and non-negative (NaN sorts above infinity)."""
    return (hours >= 0) & (hours < float("inf"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in conditions.items()))
    )


def first_matching_label(conditions: Mapping[str, Column], otherwise: str) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none match."""
    labels = (F.when(cond, label) for label, cond in conditions.items())
    return F.coalesce(*labels, F.lit(otherwise))
