"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle any occurrence
contains at least one seed unchanged, so a single Aho-Corasick pass finds every candidate, and the
expensive fuzzy matching runs only on a small window around each one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from wardflow.llm.corpus import per_text
from wardflow.llm.word_runs import collapse_whitespace
from wardflow.llm.words import NORMALIZATION_TABLE


@dataclass(frozen=True)
class LicenseNotice:
    """A lowercase license phrase and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self):
        if (
            b" ".join(
                self.phrase.encode().translate(NORMALIZATION_TABLE).split()
            ).decode()
            != self.phrase
        ):
            raise ValueError(
                f"not lower-case words joined by single spaces: {self.phrase!r}"
            )
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(
                f"{self.phrase!r} cannot be split into {self.max_edits + 1} seeds"
            )

    def seeds(self) -> list[tuple[int, str]]:
        """Split the phrase into ``(offset, seed)`` pairs."""
        n_seeds = self.max_edits + 1
        offsets = [len(self.phrase) * i // n_seeds for i in range(n_seeds + 1)]
        return [(start, self.phrase[start:end]) for start, end in pairwise(offsets)]


# Names and opening phrases of common licenses. The three core notices cover most cases.
CORE_NOTICES = (
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("reserved", "all rights reserved", 2),
)
NOTICES = (
    *CORE_NOTICES,
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("bsd", "bsd license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("gfdl", "gnu free documentation license", 3),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "public domain", 1),
)

_SCAN_RESULT_SCHEMA = """struct<n_words: long, matches: array<struct<
    label: string, phrase: string, edits: int, word: long, start: long, end: long>>>"""


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` per row, including duplicates and null ids.

    Matching ignores ASCII case and collapses each run of ASCII punctuation and whitespace to one
    space. A match spans whole words and has the notice's ``label`` and ``phrase``, the number of
    ``edits``, the index of its first ``word``, and its ``start`` and exclusive ``end`` as code
    point offsets in the original text. Overlapping matches of the same notice are resolved by
    fewest edits, then earliest position. Matches are in text order; empty or null text has none.
    """
    if not notices:
        raise ValueError("no notices to look for")
    scan_result = per_text(_LicenseScanner(notices).scan, _SCAN_RESULT_SCHEMA)
    return docs.select("doc_id", scan_result.alias("scan")).select("doc_id", "scan.*")


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]):
        self.notices = notices
        self.seeds = ahocorasick.Automaton()
        for notice_idx, notice in enumerate(notices):
            for offset, seed in notice.seeds():
                entry = (notice_idx, offset + len(seed) - 1)
                self.seeds.add_word(seed, [*self.seeds.get(seed, []), entry])
        self.seeds.make_automaton()
        self.patterns = [
            [
                regex.compile(f" ((?:{regex.escape(notice.phrase)}){{e<={edits}}}) ")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in notices
        ]

    def scan(self, text: bytes) -> dict:
        normalized = (
            b" %b " % collapse_whitespace(text.translate(NORMALIZATION_TABLE))
        ).decode(errors="replace")
        n_words = 0 if normalized == "  " else normalized.count(" ") - 1
        candidates = {
            (notice_idx, end - offset)
            for end, entries in self.seeds.iter(normalized)
            for notice_idx, offset in entries
        }
        hits = {
            match
            for candidate in candidates
            if (match := self._verify(normalized, *candidate))
        }
        return {
            "n_words": n_words,
            "matches": self._report(text, normalized, hits) if hits else [],
        }

    def _verify(
        self, normalized: str, notice_idx: int, start: int
    ) -> tuple[int, int, int, int] | None:
        """Return the match with the fewest edits that begins near ``start``, or None."""
        notice = self.notices[notice_idx]
        padding = notice.max_edits + 1
        window = max(start - padding, 0), start + len(notice.phrase) + padding
        for edits, pattern in enumerate(self.patterns[notice_idx]):
            if match := pattern.search(normalized, *window):
                return edits, *match.span(1), notice_idx
        return None

    def _report(
        self, text: bytes, normalized: str, hits: set[tuple[int, int, int, int]]
    ) -> list[dict]:
        """Deduplicate overlapping matches per notice and map offsets back to the original text."""
        normalized_starts, _ = _find_word_spans(normalized)
        starts, ends = _find_word_spans(
            text.translate(NORMALIZATION_TABLE).decode(errors="replace")
        )
        matches, matched_words = [], set()
        for edits, start, end, notice_idx in sorted(hits):
            start_word, end_word = normalized_starts.searchsorted([start, end]).tolist()
            words = {(notice_idx, word_idx) for word_idx in range(start_word, end_word)}
            if words and matched_words.isdisjoint(words):
                matched_words |= words
                notice = self.notices[notice_idx]
                metadata = {
                    "label": notice.label,
                    "phrase": notice.phrase,
                    "edits": edits,
                }
                span = {
                    "word": start_word,
                    "start": starts[start_word],
                    "end": ends[end_word - 1],
                }
                matches.append(metadata | span)
        return sorted(matches, key=lambda match: (match["word"], match["phrase"]))


def _find_word_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets, in code points, of the space-delimited words."""
    in_word = np.frombuffer(text.encode("ascii", errors="replace"), np.uint8) != ord(
        " "
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
