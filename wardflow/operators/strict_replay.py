"""Apply the admission rules with strict event-by-event semantics, without a sequential scan.

An accepted admission's stay ends at the next discharge for that patient and bed. Each admission is
therefore a claim on two resources, a patient and a bed, for an interval known in advance. Its
conflicts are the earlier, still active claims on either resource, and it is accepted unless one of
them is.

Each iteration accepts the claims without conflicts, then propagates acceptance by two rules:

* Successor: after an accepted claim ends, the next claim on its patient is accepted if it has no
  bed conflict, and likewise the next claim on its bed if it has no patient conflict.
* Single conflict: a claim is accepted if its only conflict is itself blocked by an accepted claim.

Implication chains are resolved in parallel by pointer doubling, so a chain of n claims takes log n
steps. Claims that overlap an accepted claim are rejected, and the rest go to the next iteration.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.rules import is_admission, is_discharge
from wardflow.operators.keyed import flag_matches
from wardflow.operators.lifecycle import stay_events
from wardflow.operators.running import following, max_before, sum_before, with_running
from wardflow.schemas import PATIENT_BED_KEY
from wardflow.sources.scratch import release, store

# A claim's interval endpoints are positions in event order: microseconds, then sequence number.
_START = ["start_micros", "start_seq"]
_END = ["end_micros", "end_seq"]
_CLAIM = [*PATIENT_BED_KEY, *_START, *_END]
_OPEN_END = (1 << 63) - 1


def replay_lifecycle(events: DataFrame) -> DataFrame:
    """Return the stays produced by replaying the events in order, starting with all beds free.

    An admission is permanently rejected if its patient or bed has an open stay. A discharge closes
    the open stay for its patient and bed, and is ignored if there is none.
    """
    pending, accepted = _build_claims(events), []
    while not accepted or not pending.isEmpty():
        remaining = _resolve_claims(pending)
        accepted.append(remaining.filter("succeeds"))
        pending = remaining.filter("NOT succeeds").select(_CLAIM)

    end_micros = F.nullif(F.col("end_micros"), F.lit(_OPEN_END))
    return reduce(DataFrame.unionByName, accepted).select(
        F.col("start_seq").alias("admission_seq"),
        *PATIENT_BED_KEY,
        F.timestamp_micros("start_micros").alias("admission_time"),
        F.timestamp_micros(end_micros).alias("discharge_time"),
    )


def _build_claims(events: DataFrame) -> DataFrame:
    positioned = stay_events(events).select(
        *PATIENT_BED_KEY,
        "activity_type",
        F.unix_micros("activity_time").alias("start_micros"),
        F.col("seq").alias("start_seq"),
    )
    next_discharge = following(F.when(is_discharge(), F.struct(*_START)))
    paired = with_running(
        positioned.distinct(), PATIENT_BED_KEY, _START, discharge=next_discharge
    )
    end_cols = [
        F.coalesce(F.col("discharge")[field], F.lit(_OPEN_END)).alias(name)
        for field, name in zip(_START, _END)
    ]
    return paired.filter(is_admission()).select(*PATIENT_BED_KEY, *_START, *end_cols)


def _resolve_claims(claims: DataFrame) -> DataFrame:
    """Drop rejected claims and set ``succeeds`` to true for those known to be accepted."""
    with_conflicts = store(_with_conflicts(claims))
    implications = _propagate_implications(_build_implications(with_conflicts))
    proven = implications.filter(F.isnull("cause")).select(
        F.col("effect").alias("start_seq")
    )
    flagged = flag_matches(with_conflicts, proven, ["start_seq"], "is_proven").select(
        *_CLAIM, (F.col("is_proven") | F.isnull("rival")).alias("succeeds")
    )
    held_until = max_before(F.when(F.col("succeeds"), F.array(*_END)))
    by_resource = with_running(
        _explode_by_resource(flagged), ["held", "kind"], _START, held_until=held_until
    )
    is_free = F.coalesce(F.col("held_until") < F.array(*_START), F.lit(True))
    availability = by_resource.groupBy(flagged.columns).agg(
        F.bool_and(is_free).alias("is_free")
    )
    remaining = store(availability.filter("is_free").drop("is_free"))
    release(with_conflicts, implications)
    return remaining


def _explode_by_resource(claims: DataFrame) -> DataFrame:
    """Explode each claim into one row per ``held`` resource: patient (``kind`` 0) and bed (1)."""
    return claims.select(
        "*", F.posexplode(F.array(*PATIENT_BED_KEY)).alias("kind", "held")
    )


def _with_conflicts(claims: DataFrame) -> DataFrame:
    """Add conflict columns using a sweep line over the interval endpoints.

    ``rival`` identifies one conflicting claim, if any. For each resource kind, ``rivals`` holds the
    conflict count and ``next`` holds the first claim that starts after this one ends.
    """

    def make_endpoint(position: list[str], step: int) -> Column:
        micros, seq = map(F.col, position)
        return F.struct(
            micros.alias("micros"), seq.alias("seq"), F.lit(step).alias("step")
        )

    def pivot_by_kind(name: str, condition: Column) -> Column:
        values = (
            F.max(F.when(condition & (F.col("kind") == kind), F.col(name)))
            for kind in (0, 1)
        )
        return F.array(*values).alias(name)

    is_start = F.col("step") > 0
    endpoints = with_running(
        _explode_by_resource(claims).select(
            "*", F.inline(F.array(make_endpoint(_START, 1), make_endpoint(_END, -1)))
        ),
        ["held", "kind"],
        ["micros", "seq"],
        rivals=sum_before(F.col("step")),
        last_to_end=max_before(F.when(is_start, F.array(*_END, "start_seq"))),
        next=following(F.when(is_start, F.col("start_seq"))),
    )
    conflict_seq = F.max(
        F.when(is_start & (F.col("rivals") > 0), F.col("last_to_end")[2])
    ).alias("rival")
    return endpoints.groupBy(_CLAIM).agg(
        conflict_seq,
        pivot_by_kind("rivals", is_start),
        pivot_by_kind("next", ~is_start),
    )


def _build_implications(claims: DataFrame) -> DataFrame:
    """Build edges per ``rule``: claim ``effect`` is accepted if ``cause`` is accepted or null."""
    seq, rule = F.col("start_seq"), F.col("rule")
    conflicted = claims.filter(F.isnotnull("rival"))
    effects = conflicted.select(seq.alias("effect"), "rival", "rivals")
    successor_edges = (
        claims.select(seq.alias("cause"), F.posexplode("next").alias("rule", "effect"))
        .join(effects, "effect")
        .filter(F.col("rivals")[1 - rule] == 0)
    )
    single_conflict_edges = (
        effects.filter(F.col("rivals")[0] + F.col("rivals")[1] == 1)
        .join(
            conflicted.select(seq.alias("rival"), F.col("rival").alias("cause")),
            "rival",
        )
        .withColumn("rule", F.lit(2))
    )
    causes = conflicted.select(seq.alias("cause"))
    edges = flag_matches(
        successor_edges.unionByName(single_conflict_edges), causes, ["cause"], "is_open"
    )
    return edges.select(
        "rule", F.when(F.col("is_open"), F.col("cause")).alias("cause"), "effect"
    )


def _propagate_implications(implications: DataFrame) -> DataFrame:
    """Propagate implications by pointer doubling until no more claims are proven.

    Within a rule, a claim has at most one effect or at most one cause, so the self-join cannot
    cause a row explosion.
    """
    implications = store(implications)
    proven_count = 0
    while True:
        proven = implications.filter(F.isnull("cause")).distinct()
        previous_count = proven_count
        proven_count = proven.count()
        if proven_count == previous_count:
            return implications
        first_hop = implications.withColumnRenamed("effect", "between")
        second_hop = implications.withColumnRenamed("cause", "between")
        doubled = first_hop.join(second_hop, ["rule", "between"]).drop("between")
        stale = implications
        implications = store(doubled.unionByName(proven))
        release(stale)
