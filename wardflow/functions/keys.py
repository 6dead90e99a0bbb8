"""Deterministic hash keys for the star schema, derived only from each row's values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.times import to_utc_ntz

# Delimiter and null placeholder used to build the hash input.
KEY_SEPARATOR = "||"
MISSING_ATTRIBUTE = "NA"

_KEY_BYTES = 32


def surrogate_key(*parts: Column | str) -> Column:
    """Return the hex-encoded SHA-256 hash of the non-null parts."""
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256)


def row_hash(*columns: str) -> Column:
    """Hash the tracked attributes, using a placeholder for nulls to preserve column positions."""
    return surrogate_key(
        *(
            F.ifnull(F.col(name).cast("string"), F.lit(MISSING_ATTRIBUTE))
            for name in columns
        )
    )


def patient_key(start_time: Column | str) -> Column:
    """Build the key for a patient version or stay from ``patient_id`` and ``start_time``."""
    return surrogate_key("patient_id", to_utc_ntz(start_time).cast("string"))


def ward_key() -> Column:
    """Build the ward surrogate key from ``department`` and ``hospital_id``."""
    return surrogate_key("department", "hospital_id")


def pack_key_sql(column: str) -> str:
    """Build SQL that converts a hex key to binary, halving its shuffle size.

    Other strings are preserved and left-padded to be longer than a packed key, so packed values
    are equal if and only if the original strings are equal.
    """
    is_hex_key = f"octet_length({column}) = {2 * _KEY_BYTES} AND lower(hex(unhex({column}))) = {column}"
    return f"if({is_hex_key}, unhex({column}), binary(space({_KEY_BYTES + 1}) || {column}))"


def pack_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert ``columns`` to binary using :func:`pack_key_sql`."""
    return df.withColumns({name: F.expr(pack_key_sql(name)) for name in columns})


def unpack_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore columns encoded by :func:`pack_keys` to their original strings."""

    def unpack_column(name: str) -> Column:
        unpadded = F.substr(name, F.lit(_KEY_BYTES + 2)).cast("string")
        return F.when(F.length(name) == _KEY_BYTES, F.lower(F.hex(name))).otherwise(
            unpadded
        )

    return df.withColumns({name: unpack_column(name) for name in columns})
