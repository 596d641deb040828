"""Queries that run each corpus operator with production settings on a data directory's tables."""

from __future__ import annotations

import os
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortyard.llm.decontamination import find_contamination
from sortyard.llm.exact_dedup import mark_duplicates, text_digest
from sortyard.llm.frames import text_or_empty
from sortyard.llm.jaccard import cluster_near_duplicates
from sortyard.llm.language import LanguageModel
from sortyard.llm.packing import pack_documents
from sortyard.llm.quality import QualityModel
from sortyard.llm.suffix_dedup import remove_duplicate_substrings
from sortyard.llm.toxicity import ToxicityModel
from sortyard.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules


class HoldoutFold(NamedTuple):
    """The fold of documents held out from training for model evaluation."""

    remainder: int
    folds: int

    def held_out(self) -> Column:
        fold = F.crc32(F.col("doc_id").cast("string")) % self.folds
        return (fold == self.remainder).alias("held_out")


QUALITY_FOLD = HoldoutFold(2, 4)
TOXICITY_FOLD = HoldoutFold(0, 5)
LANGUAGE_FOLD = HoldoutFold(1, 3)
MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 0

# Each rule is (host, path, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the matched items for each document."""
    documents, benchmark = (
        read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, RULE_SCHEMA)
    verdicts = apply_url_rules(
        read(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    return QualityModel.fit(read(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``MIN_QUALITY``."""
    scored = fit_quality_model(spark, data_dir).score(_texts(spark, data_dir))
    return _select_predictions(scored, F.col("quality"), MIN_QUALITY, QUALITY_FOLD)


def pack(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences, returning chunks with token ids and their checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return pack_documents(documents, tokenizer_path, SEQUENCE_TOKENS, END_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return pack(read(spark, data_dir, "documents")).drop("ids")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the retained document and the text digest."""
    documents = read(spark, data_dir, "documents")
    return mark_duplicates(documents, text_sha256=text_digest(text_or_empty(documents)))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return cluster_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic span count."""
    texts = _texts(spark, data_dir)
    model = ToxicityModel.fit(
        texts, _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    )
    span_count = F.size("spans").alias("n_spans")
    return _select_predictions(
        model.tag(texts), F.col("toxicity"), MIN_TOXICITY, TOXICITY_FOLD, span_count
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes, returning per-document counts and a digest of what remains."""
    return remove_duplicate_substrings(
        read(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language, confidence score and language span count."""
    held_out = LANGUAGE_FOLD.held_out()
    model = LanguageModel.fit(read(spark, data_dir, "documents").filter(~held_out))
    return model.identify(_texts(spark, data_dir)).select(
        "doc_id",
        held_out,
        F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        F.size("spans").alias("n_spans"),
    )


def get_reference_sql(query_name: str) -> str:
    """Return the reference DuckDB SQL for the named query function."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label: str, fold: HoldoutFold
) -> DataFrame:
    labels = read(spark, data_dir, "labels").filter(~fold.held_out())
    return labels.select("doc_id", F.col(label).alias("label"))


def _select_predictions(
    scored: DataFrame,
    score: Column,
    threshold: float,
    fold: HoldoutFold,
    *extra_columns: Column,
) -> DataFrame:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", fold.held_out(), score.alias("score"), predicted, *extra_columns
    )
