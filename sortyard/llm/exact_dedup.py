"""Exact deduplication by progressive refinement, in built-in functions only.

Texts are grouped by length, then by a hash of their first bytes, then by the SHA-256 of all their
bytes. A text that is alone in its group is unique and leaves the search, so only the survivors of
the two cheap steps are normalised and hashed in full. No step shuffles a text, and each counts
before it shuffles, so that a text with millions of copies burdens no task.

Texts are equal if they are identical after lower-casing A to Z. A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.llm.frames import (
    ROW_KEY,
    fold_ascii,
    row_key,
    mark_bloom_matches,
    text_or_empty,
    anti_join,
)
from sortyard.session import checkpoint

PREFIX_CHARACTERS = 128


def text_digest(text: Column) -> Column:
    """The SHA-256 of the normalised ``text``, in lower-case hexadecimal."""
    return F.sha2(fold_ascii(text), 256)


def find_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that share their text with another row.

    Returns their row key, their group's size and ``keep_id`` (its largest id), whether they are
    the one that is ``kept``, and ``n_rows``, the number of rows with this very id and text.
    """
    text = F.col("text")
    texts = documents.select("doc_id", text_or_empty(documents).alias("text"))
    texts = texts.withColumns(
        {
            "length": F.octet_length(text),
            "prefix": F.xxhash64(fold_ascii(F.substring(text, 1, PREFIX_CHARACTERS))),
        }
    )
    survivors = checkpoint(texts.select("length", "prefix"))
    survivors = mark_bloom_matches(
        survivors, _find_duplicate_keys(survivors, "length")
    ).filter("sieved")
    survivors = mark_bloom_matches(
        texts, _find_duplicate_keys(survivors, "length", "prefix")
    ).filter("sieved")
    hashed = checkpoint(
        survivors.withColumns(
            {**row_key(survivors), "digest": F.unhex(text_digest(text))}
        )
        .groupBy("digest", "doc_id", *ROW_KEY)
        .agg(F.count("*").alias("n_rows"))
    )
    identity = F.struct("doc_id", *ROW_KEY)
    # With both sides stored, adaptive execution can split the join of an outsized group.
    groups = checkpoint(
        hashed.groupBy("digest")
        .agg(F.sum("n_rows").alias("group_size"), F.max(identity).alias("keeper"))
        .filter(F.col("group_size") > 1)
    )
    return hashed.join(groups, "digest").select(
        *ROW_KEY,
        "n_rows",
        "group_size",
        F.col("keeper.doc_id").alias("keep_id"),
        (identity == F.col("keeper")).alias("kept"),
    )


def mark_duplicates(documents: DataFrame, **carried: Column) -> DataFrame:
    """For each row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carried`` columns.

    Of equal texts the largest id stays; a null id is the smallest. A row that is repeated, id and
    all, counts each time and gets the same answer each time. Other columns are ignored, and an
    empty table gives no rows.
    """
    columns = {"doc_id": documents["doc_id"], **row_key(documents), **carried}
    rows = documents.select(*(value.alias(name) for name, value in columns.items()))
    return rows.join(find_duplicates(documents), ROW_KEY, "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("kept", F.lit(True)).alias("kept"),
        *carried,
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Exactly one row per text, with all its columns, even if the row that stays is repeated."""
    copies = checkpoint(find_duplicates(documents))
    key = row_key(documents)
    repeated = F.col("n_rows") > 1
    result = anti_join(documents, key, copies.filter(repeated | ~F.col("kept")))
    ties = copies.filter(repeated & F.col("kept"))
    if ties.isEmpty():
        return result
    keyed = (value.alias(name) for name, value in key.items())
    tied = documents.select(F.struct("*").alias("row"), *keyed).join(
        ties, ROW_KEY, "left_semi"
    )
    return result.union(
        tied.groupBy(ROW_KEY).agg(F.first("row").alias("row")).select("row.*")
    )


def _find_duplicate_keys(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy(*columns).count().filter(F.col("count") > 1).select(*columns)
