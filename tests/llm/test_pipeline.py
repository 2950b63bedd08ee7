"""Tests for the corpus pipeline, using a synthetic corpus with a test case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gasboard.llm.stages import stage
from tests.builders import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, text

BENCHMARK_ITEM = text(500, 25)


def rude(seed):
    return f"{text(seed, 30)} dimwit {text(seed + 1, 30)} stinker"


def junk(seed):
    return text(seed).replace(" ", " | ")


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    doc_ids = range(1000, 1400)
    generators = [(rude, junk, text, text, text)[doc_id % 5] for doc_id in doc_ids]
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": [generator(2 * i) for i, generator in zip(doc_ids, generators)],
        },
        "labels": {
            "doc_id": doc_ids,
            "quality": [int(generator is not junk) for generator in generators],
            "toxic": [int(generator is rude) for generator in generators],
        },
        "benchmark": {"item_id": [1, 2], "text": [BENCHMARK_ITEM, text(2 * 1002)]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_its_target_rows_and_keeps_edge_cases(spark, corpus_dir):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS[:4]),
        (None, text(1)),
        (10, text(2)),
        (11, text(3, 30_000)),
    ]
    rejects_by_stage = {
        "toxicity": [(20, rude(4)), (21, rude(6).replace("dimwit", "d1mw1t").upper())],
        "quality": [(30, junk(8))],
        "near_duplicates": [(10, text(2)), (40, text(2)), (41, text(3, 29_000))],
        "decontamination": [(50, f"{text(9)}\n{BENCHMARK_ITEM}")],
    }
    docs_df = documents(
        spark,
        [*clean_rows, *(row for rows in rejects_by_stage.values() for row in rows)],
    )
    columns = docs_df.columns
    for stage_name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, corpus_dir))
        del rejects_by_stage[stage_name]
        expected = [
            *clean_rows,
            *(row for rows in rejects_by_stage.values() for row in rows),
        ]
        assert docs_df.columns == columns
        assert_same_rows(docs_df.select("doc_id", "text"), expected)
    encoded_df = corpus_pipeline.encode(spark, docs_df, corpus_dir).filter(
        "sample_no = 0 AND round_trip"
    )
    assert_same_rows(
        encoded_df.select("doc_id"), [(doc_id,) for doc_id, _ in clean_rows]
    )


def test_end_to_end_run_encodes_clean_documents(spark, corpus_dir):
    encoded_df = corpus_pipeline.run(spark, corpus_dir).select("doc_id", "sample_no")
    clean_ids = [doc_id for doc_id in range(1003, 1400) if doc_id % 5 > 1]
    assert_same_rows(
        encoded_df,
        [(doc_id, sample_no) for doc_id in clean_ids for sample_no in (0, 1)],
    )


def test_pipeline_handles_empty_corpus(spark, corpus_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{corpus_dir}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
