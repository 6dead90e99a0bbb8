"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünïcödé İstanbul STRASSE ß 😀 é ́",
    "no break and\x1cno\x85split here",
    "﻿nul\x00inside and � too",
    "x" * 5_000,
]

# Column names the operators use internally, plus a dotted name that resembles a nested field.
CONFLICTING_COLUMN_NAMES = (
    """bit bitmaps block bucket component_id content copies count fingerprint hash ids
    key kept label length membership n_tokens n_words number offset original payload piece posterior
    rate row row.text scan score sequence_id spans start starts term""".split()
)

_SYLLABLES = {
    "en": "th er on re an ing st ou ed ly".split(),
    "de": "sch ei ung ich au ber zu keit ä pf".split(),
    "es": "ción ll ado que ñ rr os ía ja ue".split(),
}


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame of texts, using each text's index as its ``doc_id``."""
    return create_df(spark, "doc_id long, text string", enumerate(texts)).repartition(
        partitions
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


class TextGenerator(random.Random):
    """Generate synthetic text with Zipf-like word frequencies, as in natural language."""

    def word(self, lang: str = "en") -> str:
        digits = str(int(10 ** self.uniform(0, 3.5)))
        return "".join(_SYLLABLES[lang][int(digit)] for digit in digits)

    def words(self, count: int, lang: str = "en") -> list[str]:
        return [self.word(lang) for _ in range(count)]

    def prose(self, num_words: int, lang: str = "en") -> str:
        sentences = (
            " ".join(self.words(10, lang)).capitalize() for _ in range(num_words // 10)
        )
        return "".join(
            sentence + self.choice([". ", ". ", ".\n"]) for sentence in sentences
        )

    def junk(self, num_words: int, lang: str = "en") -> str:
        add_noise = self.choice(
            [lambda word: f"{word.upper()}!!", lambda word: f"{word}$$$"]
        )
        return " ".join(map(add_noise, self.words(num_words, lang)))
