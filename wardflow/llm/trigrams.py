"""A trigram index of the documents that a regular expression can match, in built-in functions.

After Cox, "Regular Expression Matching with a Trigram Index" (2012). The index ignores case, and a
query only ever errs towards more candidates.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.corpus import select_docs_with_id
from wardflow.llm.expressions import let

# Beyond so many spellings, part of a pattern is treated as matching anything.
_MAX_EXACT_STRINGS = 64
_MAX_CLASS_SIZE = 8
_CHUNK_BYTES = 1024


@dataclass(frozen=True)
class Query:
    """All, or any, of ``parts``: trigrams and other queries."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        nested = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*nested)


MATCH_ALL = Query(True, ())


def trigram_query(pattern: str) -> Query:
    """The trigrams that a text must hold to match; :data:`ANYTHING` if none are mandatory."""
    return _to_query(_analyse(regex_syntax.parse(pattern)))


def build_index(docs: DataFrame) -> DataFrame:
    """The postings: per ``trigram`` and ``block`` of 64 ids, a ``bitmap`` of the documents with it.

    The result can be stored and serve any later rules. Used directly, a search's filter on the
    trigram is pushed below the aggregation, so only the postings that it needs are ever shuffled.
    Rows without an id are not indexed, and rows that share one share their postings.
    """

    def overlapping_pieces(text: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(_CHUNK_BYTES)
        )
        return F.transform(
            starts, lambda start: F.substring(text, start, _CHUNK_BYTES + 2)
        )

    pieces = let(F.lower("text").cast("binary"), overlapping_pieces)
    offsets = F.sequence(F.lit(1), F.length("piece") - 2)
    place = block_of("doc_id").alias("block"), bit_of("doc_id").alias("bit")
    trigram = F.substring("piece", F.col("offset"), 3).cast("string")
    return (
        select_docs_with_id(docs)
        .select(*place, F.explode(pieces).alias("piece"))
        .filter(F.length("piece") >= 3)
        .select("*", F.explode(offsets).alias("offset"))
        .groupBy(trigram.alias("trigram"), "block")
        .agg(F.bit_or("bit").alias("bitmap"))
    )


def candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Per ``block`` with a candidate, ``bitmaps``: the documents that satisfy each query."""
    wanted = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = (
        index.filter(F.col("trigram").isin(wanted))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap"))).alias(
                "postings"
            )
        )
    )
    bitmaps = F.array(*(_evaluate_query(query, F.col("postings")) for query in queries))
    found = postings.select("block", bitmaps.cast("array<long>").alias("bitmaps"))
    return found.filter(F.exists("bitmaps", lambda bitmap: bitmap != 0))


def block_of(doc_id: str) -> Column:
    return F.shiftright(F.col(doc_id).cast("long"), 6)


def bit_of(doc_id: str) -> Column:
    place = F.col(doc_id).cast("long").bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _evaluate_query(query: Query | str, postings: Column) -> Column:
    if isinstance(query, str):
        return F.coalesce(postings[query], F.lit(0))
    bitmaps = (_evaluate_query(part, postings) for part in query.parts)
    if query.needs_all:
        return reduce(lambda left, right: left.bitwiseAND(right), bitmaps, F.lit(-1))
    return reduce(lambda left, right: left.bitwiseOR(right), bitmaps)


# What is known about part of a pattern: every string that it can match, or else a query.
_MatchInfo = set[str] | Query


def _analyse(nodes: Iterable[tuple]) -> _MatchInfo:
    """A concatenation: spell it out as far as possible, and require each stretch so spelled."""
    required, spellings = [], {""}
    for known in (_analyse_node(str(kind), value) for kind, value in nodes):
        if isinstance(known, Query):
            required += [spellings, known]
            spellings = {""}
        elif len(spellings) * len(known) > _MAX_EXACT_STRINGS:
            required.append(spellings)
            spellings = known
        else:
            spellings = {head + tail for head in spellings for tail in known}
    return _all_of(map(_to_query, [*required, spellings])) if required else spellings


def _analyse_node(kind: str, value) -> _MatchInfo:
    match kind, value:
        case "LITERAL", code if code < 128:
            return {chr(code).lower()}
        case "RANGE", (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case "IN", members:
            known = _merge_alternatives([_analyse([member]) for member in members])
            return (
                known
                if isinstance(known, set) and len(known) <= _MAX_CLASS_SIZE
                else MATCH_ALL
            )
        case "BRANCH", (_, branches):
            return _merge_alternatives([_analyse(branch) for branch in branches])
        case "SUBPATTERN", (*_, body):
            return _analyse(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (least, most, body):
            if (least, most) == (0, 1):
                return _merge_alternatives([{""}, _analyse(body)])
            opening = _analyse(list(body) * min(least, 3))
            return opening if least == most <= 3 else _to_query(opening)
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}
    return MATCH_ALL


def _merge_alternatives(options: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(option, set) for option in options):
        return set().union(*options)
    return _any_of(map(_to_query, options))


def _to_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    shortest = [
        text for text in sorted(known) if not any(s in text for s in known - {text})
    ]
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in shortest
    )


def _all_of(parts: Iterable[Query | str]) -> Query:
    return _combine_queries(True, [part for part in parts if part != MATCH_ALL])


def _any_of(parts: Iterable[Query]) -> Query:
    parts = list(parts)
    return MATCH_ALL if MATCH_ALL in parts else _combine_queries(False, parts)


def _combine_queries(needs_all: bool, parts: list[Query | str]) -> Query:
    parts = tuple(dict.fromkeys(parts))
    return (
        parts[0]
        if len(parts) == 1 and isinstance(parts[0], Query)
        else Query(needs_all, parts)
    )
