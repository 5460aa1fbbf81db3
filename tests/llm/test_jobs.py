"""Test the jobs and pipeline on the sample corpus, against equivalent SQL where possible or else on held-out rows."""

import random
import zlib
from pathlib import Path

import pytest
import xxhash

import corpus_pipeline
from tallyhouse.llm import jobs
from tallyhouse.llm.katz import train_katz
from tallyhouse.llm.lempel_ziv import remove_earlier_passages
from tallyhouse.llm.ngrams import tokenize
from tallyhouse.llm.scratch import stored
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tallyhouse.llm.tokens import tokenize_and_chunk
from tallyhouse.registry import get_equivalent_sql
from tallyhouse.sources.tables import table_path
from tests.llm.corpora import prose
from tests.support import assert_rows_equal, connect_duckdb, operators_run

CORPUS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, n_hit STRING, original STRING"


def scored_by_own_model(documents):
    corpus = tokenize(documents)
    return train_katz(corpus, order=1).score(corpus)


@pytest.fixture
def folder_of(frame, tmp_path):
    """Write documents (duplicating the first row) and benchmark items to Parquet and return the directory."""

    def write_tables(texts: dict, items: list) -> str:
        rows = [
            (doc_id, text, "xx", None, len(text or ""), "own", "own")
            for doc_id, text in texts.items()
        ]
        frame(CORPUS_SCHEMA, *rows, *rows[:1]).write.parquet(
            table_path(tmp_path, "documents")
        )
        frame("item_id BIGINT, text STRING", *enumerate(items)).write.parquet(
            table_path(tmp_path, "benchmark")
        )
        return str(tmp_path)

    return write_tables


@pytest.mark.parametrize(
    "job", [jobs.substring_dedup, jobs.suffix_array_dedup, jobs.benchmark_contamination]
)
def test_job_matches_equivalent_sql(spark, sample_tables, job):
    result_df = job(spark, sample_tables)
    expected = connect_duckdb(sample_tables).sql(get_equivalent_sql(job))
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


@pytest.mark.parametrize(
    "job", [jobs.benchmark_contamination, jobs.host_quality, jobs.license_findings]
)
def test_native_jobs_avoid_python_udfs_and_report_every_document(
    spark, sample_tables, job
):
    with operators_run(spark) as operators:
        reported_ids = [(row.doc_id,) for row in job(spark, sample_tables).collect()]
    assert_rows_equal(
        reported_ids,
        spark.read.parquet(table_path(sample_tables, "documents")).select("doc_id"),
    )
    assert not [
        name
        for name in operators
        if any(
            keyword in name for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
        )
    ]


@pytest.mark.parametrize(
    "operator", [remove_earlier_passages, remove_repeated_bytes, scored_by_own_model]
)
def test_python_operators_preserve_passthrough_columns_of_any_type(
    frame, settings, operator
):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    extra_columns = [
        "TIMESTAMP '2024-01-02 03:04:05' AS at",
        "map('k', array(1.5)) AS m",
        "NULL AS none",
        "X'00FF' AS raw",
    ]
    input_df = frame("doc_id INT, text STRING", (1, "a b"), (2, None)).selectExpr(
        "*", *extra_columns
    )
    expected_df = input_df.drop("text")
    assert (
        operator(input_df).select(expected_df.columns).orderBy("doc_id").collect()
        == expected_df.collect()
    )


def test_fingerprints_are_reported_as_sixteen_hex_digits(spark, folder_of):
    texts = {1: None, **{doc_id: f"word{doc_id}" for doc_id in range(2, 9)}}
    expected = [
        (doc_id, xxhash.xxh64_hexdigest(text.encode(), 42), doc_id)
        for doc_id, text in texts.items()
        if text
    ]
    assert_rows_equal(
        jobs.simhash_groups(spark, folder_of(texts, [])),
        [(1, "0" * 16, 1)] * 2 + expected,
    )


def test_language_accuracy_on_held_out_documents(spark, corpus_tables):
    ground_truth_df = spark.read.parquet(table_path(corpus_tables, "documents"))
    held_out_df = (
        jobs.language_predictions(spark, corpus_tables)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_toxicity_precision_and_recall_on_held_out_documents(spark, corpus_tables):
    data_dir = str(Path(corpus_tables).with_name("sf0.1"))
    held_out_df = jobs.toxicity_scores(spark, data_dir).where("held_out")
    labelled_df = held_out_df.join(
        spark.read.parquet(table_path(data_dir, "labels")), "doc_id"
    )
    true_positives, actual_positives, predicted_positives = labelled_df.selectExpr(
        "sum(predicted * toxic)", "sum(toxic)", "sum(predicted)"
    ).first()
    assert (
        true_positives / actual_positives > 0.9
        and true_positives / predicted_positives > 0.9
    )


def test_backoff_predicts_held_out_documents_better_than_unigrams(spark, sample_tables):
    held_out_df = jobs.katz_scores(spark, sample_tables).where("held_out")
    assert (
        held_out_df.selectExpr("avg(int(base_score < score AND score < 0))").first()[0]
        > 0.9
    )


def test_each_pipeline_stage_produces_expected_output(spark, folder_of):
    rng = random.Random(1)
    clean_text, long_text, shared_passage, benchmark_text, *unique_texts = (
        prose(rng, n_words, 5000) for n_words in (200, 4000, 60, 20, 80, 80, 80)
    )
    texts = {1: clean_text, 2: "12 34", 3: None, 4: long_text, 5: long_text + "more"}
    texts |= {
        6: f"{unique_texts[0]}<{shared_passage}",
        7: f"{shared_passage}>{unique_texts[1]}",
        8: unique_texts[2] + benchmark_text,
        9: shared_passage,
    }
    data_dir = folder_of(texts, [benchmark_text])

    documents_df, doc_ids_by_stage = (
        spark.read.parquet(table_path(data_dir, "documents")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stored(stage(spark, documents_df, data_dir))
        assert result_df.dtypes == documents_df.dtypes
        documents_df = result_df
        doc_ids_by_stage.append(sorted(row.doc_id for row in documents_df.collect()))
    assert doc_ids_by_stage == [
        [1, 1, 4, 5, 6, 7, 8, 9],
        [1, 4, 6, 7, 8, 9],
        [1, 4, 6, 7, 8],
        [1, 4, 6, 7],
    ]
    expected_texts = {
        1: clean_text,
        4: long_text,
        6: f"{unique_texts[0]}<",
        7: f">{unique_texts[1]}",
    }
    assert_rows_equal(
        documents_df,
        [
            (doc_id, text, "xx", None, len(text), "own", "own")
            for doc_id, text in expected_texts.items()
        ],
    )
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), tokenize_and_chunk(documents_df)
    )
    assert all(zlib.crc32(row.ids) == row.ids_crc32 for row in packed_df.collect())


def test_pipeline_handles_empty_input(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of({}, [])).count() == 0
