"""Generate a small snapshot with a high rate of edge cases and data quality issues.

All data, including the corrupted messages, is synthetic. Values come from small pools, so IDs
collide, timestamps tie and events fall exactly on high-water marks, cutoffs and thresholds.
"""

import hashlib
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from wardflow.sources.snapshot import SNAPSHOT_SCHEMAS

PATIENTS = (
    [f"p{n}" for n in range(70)]
    + ["P1", "", "p" * 300, "😀", None]
    + ["placeholder"] * 25
)
BEDS = (
    [f"b{n}" for n in range(60)]
    + ["B1", "", "ｂ", "😀", "p1", None]
    + ["corridor"] * 15
)
DEPARTMENTS = ["ICU", "ICU", "icu", "ICU ", "Gériatrie", "", "x" * 350, None]
HOSPITALS = [1, 1, 2, 5_000_000_000, None]
GENDERS = ["Male", "Male", "Female", "Unknown"]
AGES = [40, 40, 40, 41, 1, 110, 0, 111, -5, None]
ACTIVITIES = (
    ["Admission"] * 8
    + ["Discharge"] * 8
    + ["Transfer", "admission", "Discharge ", None]
)
TIME_OFFSETS = [
    timedelta(microseconds=n)
    for n in (0, 0, 0, 0, 1, -1, 250_000, 999_999, -600_000_000)
]
STAY_DURATIONS = [timedelta(hours=n) for n in (-3, 0, 12, 24, 50, 50, 72, 240, 720)]
ANCIENT_TIMES = [datetime(1000, 1, 1), datetime(1582, 10, 10), datetime(1900, 1, 1)]
JOBS = ["patient_flow_gold", "PATIENT_FLOW_GOLD", "", "/" * 300]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "{}",
    "[1, 2]",
    '"text"',
    "17",
    "ping",
    '{"a":{"age":3}}',
]


def write_snapshot(data_dir: Path, tables: dict[str, list]) -> str:
    """Write ``tables`` as Parquet files. Omitted snapshot tables are written empty."""
    for name, schema in SNAPSHOT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_messy_tables(seed: int) -> dict[str, list]:
    return _MessyDataGenerator(seed).tables()


def hash_key(*parts) -> str:
    """Compute the SHA-256 key of ``parts`` using the same scheme as the stored tables."""
    formatted_parts = (
        (
            f"{part:%Y-%m-%d %H:%M:%S.%f}".rstrip("0").rstrip(".")
            if isinstance(part, datetime)
            else str(part)
        )
        for part in parts
        if part is not None
    )
    return hashlib.sha256("||".join(formatted_parts).encode()).hexdigest()


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.pairs = [(self.pick(PATIENTS), self.pick(BEDS)) for _ in range(130)]

    def tables(self) -> dict[str, list]:
        sessions = [
            (*self.pick(self.pairs[:25]), self.time("2025-02-20", 16))
            for _ in range(30)
        ]
        occupancies = [(bed, patient, time) for patient, bed, time in sessions[8:]] + [
            (self.pick(BEDS), self.pick(PATIENTS), self.time("2025-02-25", 20))
            for _ in range(15)
        ]
        events = self.events()
        patient_versions = self.versions()
        wards = self.wards()
        existing_admissions = [(row[1], row[6], row[8]) for row in events[:60]]
        facts = self.facts(sessions[4:] + existing_admissions, patient_versions, wards)
        return {
            "broker_messages": self.broker_messages(),
            "bronze_messages": self.with_copies(self.messages("2025-03-31", 12)),
            "silver_events": self.with_copies(events),
            "ward_beds": [
                (bed, self.pick(HOSPITALS[:-1]), self.pick(DEPARTMENTS[:-1]))
                for bed in dict.fromkeys([*BEDS[5:], "unused"])
                if bed is not None
            ],
            "dim_patient": self.with_copies(patient_versions),
            "dim_department": self.with_copies(wards),
            "fact_patient_flow": self.with_copies(facts),
            "open_sessions": self.with_copies(sessions),
            "bed_state": self.with_copies(occupancies),
            "patient_department_state": [
                (
                    patient,
                    self.pick(DEPARTMENTS),
                    self.pick(HOSPITALS),
                    self.time("2025-03-15", 16),
                )
                for patient in dict.fromkeys(PATIENTS[20:])
                if patient is not None
            ],
            "job_marks": [
                (job, datetime(2025, 3, day)) for day, job in enumerate(JOBS, 1)
            ],
        }

    def time(self, start_date: str, days: int) -> datetime:
        if self.random.random() < 0.005:
            return self.pick(ANCIENT_TIMES)
        offset = timedelta(hours=12 * self.random.randrange(2 * days))
        return datetime.fromisoformat(start_date) + offset + self.pick(TIME_OFFSETS)

    def with_copies(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 8 + 1)
        return self.random.sample(rows, len(rows))

    def events(self) -> list[tuple]:
        rows = []
        while len(rows) < 600:
            patient, bed = self.pick(self.pairs)
            start = self.time(
                *self.pick([("2025-02-27", 30)] * 40 + [("1969-12-31", 2)])
            )
            for offset in [timedelta(), *self.random.choices(STAY_DURATIONS[:-1], k=2)]:
                event_time = start + offset
                arrival_time = max(event_time, datetime(2025, 3, 1)) + self.pick(
                    [*TIME_OFFSETS, *STAY_DURATIONS[2:4]]
                )
                attributes = (
                    self.pick(pool) for pool in (GENDERS, AGES, DEPARTMENTS, HOSPITALS)
                )
                rows.append(
                    (
                        patient,
                        *attributes,
                        bed,
                        self.pick(ACTIVITIES),
                        event_time,
                        arrival_time,
                    )
                )
        long_stay_discharges = [
            (
                *row[:6],
                "Discharge",
                row[7] + STAY_DURATIONS[-1] + self.pick(TIME_OFFSETS),
                datetime(2025, 4, 30),
            )
            for row in rows[:30]
        ]
        rows += long_stay_discharges + self.random.choices(rows, k=40)
        return [
            (seq, *row)
            for seq, row in zip(self.random.sample(range(9000), len(rows)), rows)
        ]

    def messages(self, start_date: str, days: int) -> list[tuple]:
        rows = []
        while len(rows) < 500:
            (patient, bed), event_time = self.pick(self.pairs), self.time(
                start_date, days
            )
            event = {
                "patient_id": patient,
                "bed_id": bed,
                "activity_type": self.pick(ACTIVITIES),
            }
            for _ in range(self.pick([1, 1, 2, 3])):
                text = self.message_text(
                    {**event, "activity_time": self.time_text(event_time)}
                )
                rows.append(
                    (text, event_time + self.pick([*TIME_OFFSETS, *STAY_DURATIONS[:4]]))
                )
        return [
            (seq, *row)
            for seq, row in zip(self.random.sample(range(9000), len(rows)), rows)
        ]

    def time_text(self, event_time: datetime) -> str | None:
        iso_variants = [
            event_time.isoformat(),
            f"{event_time.isoformat()}Z",
            f"{(event_time + timedelta(hours=5, minutes=30)).isoformat()}+05:30",
            f"{(event_time - timedelta(hours=8)).isoformat()}-08:00",
        ]
        edge_cases = [
            None,
            "",
            "now",
            "10:15:00",
            "2025-02-30T10:15:00Z",
            "1970-01-01T00:00:00Z",
        ]
        return self.pick(iso_variants * 6 + edge_cases)

    def message_text(self, key_fields: dict) -> str | None:
        fields = {
            **key_fields,
            "gender": self.pick([*GENDERS, "m", "F", "fEmale", " M", "M\n", "", None]),
            "age": self.pick([*AGES, "47", 36.5, 4_000_000_000, True, [1]]),
            "department": self.pick(DEPARTMENTS),
            "hospital_id": self.pick([*HOSPITALS, "1", 2**70]),
            self.pick(["admission_source", "Age", 'qu"oté', ""]): self.pick(
                ["walk-in", None]
            ),
            "device": {"patient_id": "nested"},
        }
        sampled_fields = self.random.sample(
            list(fields.items()), len(fields) - self.pick([0, 0, 0, 1])
        )
        text = json.dumps(
            dict(sampled_fields),
            indent=self.pick([None, 1]),
            ensure_ascii=self.pick([0, 1]),
        )
        corrupted = [
            text[:-1],
            text[: len(text) // 2],
            f"[{text}]",
            text + text,
            text + "}",
        ]
        return self.pick([text] * 100 + corrupted + MALFORMED_PAYLOADS)

    def broker_messages(self) -> list[tuple]:
        rows, offsets = [], {}
        for seq, text, arrival_time in sorted(
            self.messages("2025-04-12", 8), key=lambda row: row[2]
        ):
            partition = (
                self.pick(["wards", "wards", "Wards"]),
                self.pick([0, 0, 0, 1]),
            )
            offsets[partition] = offsets.get(partition, 2**33) + self.pick(
                [1] * 8 + [2, 10**7]
            )
            payload = None if text is None else text.encode()
            rows.append((seq, *partition, offsets[partition], payload, arrival_time))
        return self.random.sample(rows, len(rows))

    def versions(self) -> list[tuple]:
        rows = {}
        for _ in range(200):
            patient = self.pick(PATIENTS)
            gender = self.pick(GENDERS)
            age = self.pick(AGES)
            start = self.time("2025-01-25", 35)
            end = self.pick(
                [
                    None,
                    start + self.pick(STAY_DURATIONS),
                    start + self.pick(STAY_DURATIONS),
                ]
            )
            attribute_hash = hash_key(gender, "NA" if age is None else age)
            surrogate_key = hash_key(patient, start, self.pick([None, None, "twin"]))
            rows[surrogate_key] = (
                patient,
                gender,
                age,
                start,
                end,
                end is None,
                attribute_hash,
                surrogate_key,
            )
        return list(rows.values())

    def wards(self) -> list[tuple]:
        wards = [(self.pick(DEPARTMENTS), self.pick(HOSPITALS)) for _ in range(22)]
        wards_by_key = {
            hash_key(*ward, self.pick([None, None, "twin"])): ward for ward in wards
        }
        return [(key, *ward) for key, ward in wards_by_key.items()]

    def facts(
        self, known_stays: list[tuple], patient_versions: list, wards: list
    ) -> list[tuple]:
        stays = [
            (*self.pick(self.pairs), self.time("2025-01-22", 40)) for _ in range(350)
        ]
        rows = {}
        for patient, bed, start in stays + known_stays:
            duration = self.pick([None, None, *STAY_DURATIONS])
            end = (
                None if duration is None else start + duration + self.pick(TIME_OFFSETS)
            )
            hours = None if end is None else (end - start) / timedelta(hours=1)
            rows[hash_key(patient, start)] = (
                self.pick(
                    [row[-1] for row in patient_versions] + [None, "unknown"] * 5
                ),
                self.pick([row[0] for row in wards] + [None, "unknown"]),
                start,
                end,
                self.pick([start] * 5 + [datetime(2024, 12, 24)]).date(),
                self.pick([hours] * 150 + [float("nan"), float("inf"), -0.0, None]),
                self.pick([end is None] * 9 + [end is not None]),
                bed,
                self.time("2025-01-25", 36),
            )
        return [(key, *row) for key, row in rows.items()]
