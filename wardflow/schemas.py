"""Schema definitions for all tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


BROKER_MESSAGES = schema(
    seq=BIGINT,
    topic=STRING,
    partition_no=BIGINT,
    msg_offset=BIGINT,
    payload=BINARY,
    received_at=TIMESTAMP,
)

BRONZE = schema(seq=BIGINT, raw_json=STRING, received_at=TIMESTAMP)

_EVENT_ATTRIBUTES = schema(
    patient_id=STRING,
    gender=STRING,
    age=INT,
    department=STRING,
    hospital_id=BIGINT,
    bed_id=STRING,
    activity_type=STRING,
)

# An admission or discharge as sent by the producer (MESSAGE) and after timestamp parsing (EVENT).
MESSAGE = schema(_EVENT_ATTRIBUTES, activity_time=STRING)
EVENT = schema(_EVENT_ATTRIBUTES, activity_time=TIMESTAMP)

SILVER = schema(
    EVENT,
    unknown_gender=BOOLEAN,
    invalid_age=BOOLEAN,
    seq=BIGINT,
    received_at=TIMESTAMP,
)

# The subset of silver columns read by downstream jobs.
SILVER_EVENTS = schema(schema(seq=BIGINT), EVENT, received_at=TIMESTAMP)

WARD_BEDS = schema(bed_id=STRING, hospital_id=BIGINT, department=STRING)

DIM_PATIENT = schema(
    patient_id=STRING,
    gender=STRING,
    age=INT,
    effective_from=TIMESTAMP,
    effective_to=TIMESTAMP,
    is_current=BOOLEAN,
    _hash=STRING,
    surrogate_key=STRING,
)

DIM_DEPARTMENT = schema(surrogate_key=STRING, department=STRING, hospital_id=BIGINT)

FACT_PATIENT_FLOW = schema(
    fact_key=STRING,
    patient_sk=STRING,
    department_sk=STRING,
    admission_time=TIMESTAMP,
    discharge_time=TIMESTAMP,
    admission_date=DATE,
    length_of_stay_hours=DOUBLE,
    is_currently_admitted=BOOLEAN,
    bed_id=STRING,
    event_ingestion_time=TIMESTAMP,
)

FACT_KEYS = ("fact_key", "patient_sk", "department_sk")

# A fact's key and partition date.
FACT_LOCATOR = schema(fact_key=STRING, admission_date=DATE)

OPEN_SESSIONS = schema(patient_id=STRING, bed_id=STRING, admission_time=TIMESTAMP)

BED_STATE = schema(bed_id=STRING, patient_id=STRING, occupied_since=TIMESTAMP)

PATIENT_DEPARTMENT_STATE = schema(
    patient_id=STRING, department=STRING, hospital_id=BIGINT, activity_time=TIMESTAMP
)

JOB_WATERMARKS = schema(job_name=STRING, last_processed_ts=TIMESTAMP)

GOLD = {
    "dim_patient": DIM_PATIENT,
    "dim_department": DIM_DEPARTMENT,
    "patient_department_state": PATIENT_DEPARTMENT_STATE,
    "open_sessions": OPEN_SESSIONS,
    "bed_state": BED_STATE,
    "fact_patient_flow": FACT_PATIENT_FLOW,
    "job_marks": JOB_WATERMARKS,
}

# Composite keys for wards, patient-bed pairs and events, and the sort order for events.
WARD_KEY = ["hospital_id", "department"]
PATIENT_BED_KEY = ["patient_id", "bed_id"]
EVENT_KEY = ["patient_id", "bed_id", "activity_type", "activity_time"]
EVENT_ORDER = ["activity_time", "seq"]
