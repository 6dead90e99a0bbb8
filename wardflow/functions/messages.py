"""JSON message parsing that tolerates malformed input.

Spark's JSON functions stop after the first value, so they accept trailing garbage and concatenated
messages. To detect these, each message is wrapped in an envelope with an end marker, which extra
text hides or displaces. The envelope's field names are random so that messages cannot spoof them.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wardflow.schemas import BOOLEAN, STRING, schema

_BODY, _END = (f"f{uuid.uuid4().hex[:12]}" for _ in range(2))


def is_one_json_value(raw_json: Column) -> Column:
    """Return true if ``raw_json`` is exactly one valid JSON value, otherwise null or false."""
    wrapped_json = F.concat(
        F.lit(f'{{"{_BODY}":'), raw_json, F.lit(f',"{_END}":true}}')
    )
    return F.json_object_keys(wrapped_json) == F.lit([_BODY, _END])


def parse_message(raw_json: Column, message_schema: StructType) -> Column:
    """Parse ``raw_json`` into a struct with the fields in ``message_schema``.

    Fields with a type mismatch are null, and all fields are null if the input is not a JSON
    object. Valid messages are parsed once. Only messages that fail are parsed again, to
    distinguish a type mismatch from malformed JSON.
    """
    wrapped_json = F.concat(
        F.lit(f'{{"{_BODY}":['), raw_json, F.lit(f',{{"{_END}":true}}]}}')
    )
    element_schema = schema(message_schema, **{_END: BOOLEAN})
    envelope_schema = schema(**{_BODY: ArrayType(element_schema)}, rejected=STRING)
    parsed = F.from_json(
        wrapped_json, envelope_schema, {"columnNameOfCorruptRecord": "rejected"}
    )
    fallback = F.from_json(
        F.when(is_one_json_value(raw_json), raw_json), element_schema
    )
    is_valid = F.get(parsed[_BODY], 1)[_END] & parsed["rejected"].isNull()
    return F.when(is_valid, F.get(parsed[_BODY], 0)).otherwise(fallback)


def extract_field_names(raw_json: Column) -> Column:
    """Return a JSON object's sorted, distinct top-level keys, or null for any other input."""
    field_names = F.json_object_keys(F.when(is_one_json_value(raw_json), raw_json))
    return F.sort_array(F.array_distinct(field_names))
