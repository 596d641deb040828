"""Preprocess raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory containing
the labels and benchmark tables. All stages except the last only filter rows of ``documents``.

Stages read only ``doc_id`` and the full, untruncated ``text``. Other columns pass through until
packing, regardless of their names or null values. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from sortyard.llm import queries
from sortyard.llm.decontamination import drop_contaminated
from sortyard.llm.exact_dedup import drop_exact_duplicates
from sortyard.llm.jaccard import drop_near_duplicates
from sortyard.session import build_session, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Null and blank texts are dropped. The score threshold is inclusive, and duplicate rows are kept
    or dropped together.
    """
    return queries.fit_quality_model(spark, sf_dir).keep(docs, queries.MIN_QUALITY)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty, null ids sort lowest, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Rows with a null id or no words never match and are always kept. Rows that share an id are kept
    or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are always kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning training sequence segments with their ids.

    Null or empty text yields only the end token id. Duplicate rows are packed once per occurrence.
    """
    return queries.pack(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("ngram_jaccard_join", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet to a subdirectory named after it, which the next stage reads. These
    subdirectories must not already exist. ``out_dir`` defaults to a new shared scratch directory.
    """
    out_dir = out_dir or scratch_folder(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("out", help="folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data, arguments.out)
