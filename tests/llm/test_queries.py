"""Test the built-in corpus queries and the pipeline on the example tables."""

from __future__ import annotations

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sortyard.llm import queries
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_documents_df,
    replace_words,
    make_edge_case_documents,
)

TABLES = ("documents", "labels", "benchmark", "pages")


@pytest.fixture(scope="module")
def data_dir(example_data):
    return example_data / "sf0.01"


def read_rows(input_dir, table):
    return pq.read_table(input_dir / f"{table}.parquet").to_pylist()


def write_data_variant(data_dir, output_dir, **replaced):
    """Copy the tables in ``data_dir`` to ``output_dir``, overriding those given in ``replaced``."""
    for name in TABLES:
        table = pq.read_table(data_dir / f"{name}.parquet")
        if name in replaced:
            table = pa.Table.from_pylist(replaced[name], table.schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def is_held_out(row, fold):
    return zlib.crc32(str(row["doc_id"]).encode()) % fold.folds == fold.remainder


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_overlap",
        "url_verdicts",
        "exact_copies",
        "near_copies",
        "repeated_passages",
    ],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.register(table, pq.read_table(data_dir / f"{table}.parquet"))
        expected = conn.sql(queries.get_reference_sql(name))
        result_df = getattr(queries, name)(spark, str(data_dir))
        assert (result_df.columns, to_multiset(result_df.collect())) == (
            expected.columns,
            to_multiset(expected.fetchall()),
        )


@pytest.mark.parametrize(
    ("query", "fold", "table", "truth", "prediction"),
    [
        (
            queries.quality_scores,
            queries.QUALITY_FOLD,
            "labels",
            "quality",
            "predicted",
        ),
        (
            queries.toxicity_scores,
            queries.TOXICITY_FOLD,
            "labels",
            "toxic",
            "predicted",
        ),
        (queries.languages, queries.LANGUAGE_FOLD, "documents", "lang", "lang_pred"),
    ],
)
def test_model_is_accurate_on_held_out_rows_without_label_leakage(
    spark, data_dir, tmp_path, query, fold, table, truth, prediction
):
    results_by_id = {row.doc_id: row for row in query(spark, str(data_dir)).collect()}
    assert len(results_by_id) == len(read_rows(data_dir, "documents"))
    assert all(
        0 <= r.score <= 1 and r.held_out == is_held_out(r, fold)
        for r in results_by_id.values()
    )
    rows = read_rows(data_dir, table)
    held_out = [row for row in rows if is_held_out(row, fold)]
    for label in {row[truth] for row in held_out}:
        predictions = [
            results_by_id[row["doc_id"]][prediction]
            for row in held_out
            if row[truth] == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions)
    for row in held_out:
        row[truth] = None
    masked_result_df = query(
        spark, write_data_variant(data_dir, tmp_path, **{table: rows})
    )
    assert to_multiset(masked_result_df.collect()) == to_multiset(
        results_by_id.values()
    )


def test_each_pipeline_stage_removes_expected_injected_document(
    spark, data_dir, tmp_path
):
    documents = read_rows(data_dir, "documents")
    high_quality_ids = {
        row["doc_id"] for row in read_rows(data_dir, "labels") if row["quality"]
    }
    long_documents = (
        row
        for row in documents
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 3000
    )
    texts = dict.fromkeys(row["text"] for row in long_documents)
    # Derive synthetic texts from high-quality documents, edited enough not to be near-duplicates.
    text_a, text_b, text_c = (
        text.replace("e ", "ea ").replace("n ", "na ") for text in list(texts)[:3]
    )
    injected = {
        9001: "buy$$$ now### " * 90,
        9002: text_a,
        9003: text_a.replace("a", "A", 1),
        9004: text_b,
        9005: replace_words(text_b, 0, 2),
        9006: f"{text_c} {read_rows(data_dir, 'benchmark')[0]['text']}",
    }
    documents += [{"doc_id": doc_id, "text": text} for doc_id, text in injected.items()]
    output_dir = tmp_path / "out"
    packed_df = corpus_pipeline.run(
        spark,
        write_data_variant(data_dir, tmp_path, documents=documents),
        str(output_dir),
    )
    stage_outputs = [
        pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(table.column_names == list(documents[0]) for table in stage_outputs[:-1])
    retained_ids = [
        set(injected),
        *(set(table["doc_id"].to_pylist()) for table in stage_outputs),
    ]
    removed_ids = [
        (before - after) & set(injected)
        for before, after in zip(retained_ids, retained_ids[1:])
    ]
    assert removed_ids == [{9001}, {9002}, {9005}, {9006}, set()]
    assert {row.doc_id for row in packed_df.collect()} == retained_ids[-2]
    assert len(retained_ids[-1] & high_quality_ids) > 0.8 * len(high_quality_ids)


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_each_pipeline_stage_handles_empty_and_edge_case_input(spark, data_dir, rows):
    documents_df = add_conflicting_columns(make_documents_df(spark, rows))
    *filter_stages, pack_stage = (stage for _, stage in corpus_pipeline.STAGES)
    for stage in filter_stages:
        filtered_df = stage(spark, documents_df, str(data_dir))
        assert filtered_df.dtypes == documents_df.dtypes
        assert to_multiset(row[:2] for row in filtered_df.collect()) <= to_multiset(
            rows
        )
    first_chunks_df = (
        pack_stage(spark, documents_df, str(data_dir))
        .filter("start = 0")
        .select("doc_id")
    )
    assert to_multiset(first_chunks_df.collect()) == to_multiset(
        row[:1] for row in rows
    )
