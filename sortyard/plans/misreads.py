"""Fuzzy-match unknown barcodes to the known ones that a scanner probably misread.

To avoid pairwise comparison, each barcode is expanded into single-character wildcard patterns.
Two barcodes are within one edit if and only if they share a pattern, so matching is an equi-join.
Patterns are shuffled as hashes and barcodes as ids; the text is joined back for matches only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortyard.operators.joins import prefilter_by_keys, salted_join
from sortyard.session import checkpoint, parallelism


def suggest_barcode_corrections(requests: DataFrame, updates: DataFrame) -> DataFrame:
    """Suggest the likely ``serial_number`` for each requested barcode missing from ``updates``.

    ``finding`` is ``spelling`` if a known barcode differs only in case or surrounding spaces, else
    ``one_character`` if one differs by a single substitution, deletion or insertion, else
    ``no_match``. If several known barcodes tie, it is ``ambiguous`` and ``serial_number`` is null.
    """
    known = _numbered(updates.select("serial_number").distinct(), "known_id")
    unknown = _numbered(
        requests.filter(F.col("barcode").isNotNull())
        .groupBy("barcode")
        .agg(F.count_distinct("request_id").alias("request_count"))
        .join(known, F.col("barcode") == F.col("serial_number"), "left_anti"),
        "unknown_id",
    )
    candidates = checkpoint(_candidate_patterns(unknown))
    # The min and max ids are enough to detect ambiguity, however many barcodes share a pattern.
    pattern_index = (
        prefilter_by_keys(_known_patterns(known), candidates, ["pattern"])
        .groupBy("pattern")
        .agg(F.min("known_id").alias("least"), F.max("known_id").alias("greatest"))
    )
    match = F.col("match")
    is_unique = match["least"] == match["greatest"]
    best_matches = checkpoint(
        salted_join(candidates, pattern_index, ["pattern"])
        .groupBy("unknown_id", "slips")
        .agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"))
        .groupBy("unknown_id")
        .agg(F.min(F.struct("slips", "least", "greatest")).alias("match"))
    )
    suggestions = best_matches.join(known, match["least"] == F.col("known_id"))
    finding = (
        F.when(match.isNull(), "no_match")
        .when(~is_unique, "ambiguous")
        .when(match["slips"] == 0, "spelling")
        .otherwise("one_character")
    )
    return unknown.join(suggestions, "unknown_id", "left").select(
        "barcode",
        "request_count",
        finding.alias("finding"),
        F.when(is_unique, F.col("serial_number")).alias("serial_number"),
    )


def _numbered(barcodes: DataFrame, id_col: str) -> DataFrame:
    return checkpoint(barcodes.withColumn(id_col, F.monotonically_increasing_id()))


def _known_patterns(known: DataFrame) -> DataFrame:
    """Expand each known barcode into one wildcard pattern per character, plus an exact pattern."""
    text, offset = F.col("text"), F.col("at")
    pattern = F.when(offset < F.length(text), _wildcard_hash(skip=1)).otherwise(
        F.xxhash64(text)
    )
    return _explode_positions(known, "serial_number").select(
        "known_id", pattern.alias("pattern")
    )


def _candidate_patterns(unknown: DataFrame) -> DataFrame:
    """Generate patterns for all barcodes within one edit, with the edit distance as ``slips``."""
    text, offset = F.col("text"), F.col("at")
    in_bounds = offset < F.length(text)
    exact = F.when(~in_bounds, F.xxhash64(text))
    substitution = F.when(in_bounds, _wildcard_hash(skip=1))
    insertion = _wildcard_hash(skip=0)
    deletion = F.when(in_bounds, F.xxhash64(F.overlay(text, F.lit(""), offset + 1, 1)))
    no_edit, one_edit = F.lit(0), F.lit(1)
    patterns = F.stack(
        F.lit(4),
        no_edit,
        exact,
        one_edit,
        substitution,
        one_edit,
        insertion,
        one_edit,
        deletion,
    )
    return (
        _explode_positions(unknown, "barcode")
        .select("unknown_id", patterns.alias("slips", "pattern"))
        .filter(F.col("pattern").isNotNull())
    )


def _explode_positions(df: DataFrame, barcode_col: str) -> DataFrame:
    """Normalize the barcode to ``text`` and emit one row per offset ``at``, 0 to its length."""
    # Repartition first, or Spark would size the tasks by the small row count before the explode.
    repartitioned = df.repartition(parallelism(df.sparkSession), barcode_col)
    normalized = repartitioned.withColumn("text", F.upper(F.trim(barcode_col)))
    return normalized.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.length("text")))
    )


def _wildcard_hash(skip: int) -> Column:
    """Hash ``text`` with a wildcard replacing ``skip`` characters starting at offset ``at``."""
    text, offset = F.col("text"), F.col("at")
    return F.xxhash64(offset, F.left(text, offset), F.substr(text, offset + skip + 1))
