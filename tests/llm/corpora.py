"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.llm.texts import Texts

Document = tuple[int | None, str | None]

# Names that collide, ignoring case, with the operators' output or internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row_id ROW_TAG length prefix digest count kept keep_id sieved _word _slice _salt row node "
    "root key keys size start ids rank n_words hit_words Quality lines spans toxicity language "
    "label"
).split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne ru sa ti vo ber dan fel gor hü çe".split()


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def generate_text(
    seed: int, num_words: int, syllables: Iterable[str] = _SYLLABLES
) -> str:
    rng, syllables = random.Random(seed), list(syllables)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` random words with tokens unique to the seed and position."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return edge cases: nulls, empty and long texts, duplicates, extreme IDs and unusual bytes."""
    duplicate_text = generate_text(901, 80)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n "),
        (-4, "\x00"),
        (-5, "123 456 !!!"),
        (-6, "İß\u0301 😀\u00a0中文\u2028ÀB"),
        (-7, generate_text(902, 40_000)),
        (-8, "a" * 30_000),
        (-9, duplicate_text),
        (-9, duplicate_text),
        (-10, generate_text(903, 60)),
        (-10, generate_text(904, 60)),
        (None, generate_text(905, 60)),
        (None, None),
        (2**63 - 1, generate_text(906, 60)),
        (-(2**63), generate_text(906, 60).upper()),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, doc_id=pa.int64(), text=pa.string())
    )


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, doc_id=pa.int64(), label=pa.int32())
    )


def make_arrow_table(rows: Iterable[tuple], **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def make_texts(texts: Iterable[str | None]) -> Texts:
    return Texts(pa.array(list(texts), pa.string()))


def add_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add columns with conflicting names, plus a map column whose name needs quoting."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return rows.withColumns(extra_columns | {"a.b c": F.create_map(F.lit(1), F.lit(2))})


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    return Counter(tuple(row) for row in rows)
