"""Tests for the built-in corpus queries and the pipeline, using the sample data."""

import zlib

import pytest

import corpus_pipeline
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    replace_words,
    generate_words,
    text,
    with_conflicting_columns,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    make_df,
    rows,
    sql_connection,
    inject_crash,
)
from vidlake.crosscheck import expected_sql
from vidlake.llm import quality_rules, queries
from vidlake.llm.corpus import read_table
from vidlake.llm.token_counts import TokenCounter


@pytest.fixture(scope="module")
def data(sample_data):
    return str(sample_data / "sf0.01")


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_groups, queries.benchmark_overlap, queries.url_verdicts],
)
def test_query_matches_reference_sql(spark, data, query):
    assert_matches_sql(spark, query, data)


def test_formatted_chats_match_reference_sql(spark, data):
    expected = (
        sql_connection(data).sql(expected_sql(queries.formatted_chats)).fetchall()
    )
    assert rows(queries.formatted_chats(spark, data)) == sorted(expected)


def test_both_quality_models_are_accurate_on_held_out_labels(spark, data):
    docs_df = read_table(spark, data, "documents")
    labels_df = read_table(spark, data, "labels")
    scored_df = queries.quality_scores(spark, data).join(labels_df, "doc_id")
    for doc_id, held_out in rows(scored_df, "doc_id", "held_out"):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
    forest = quality_rules.fit_rules(docs_df, scored_df.filter("NOT held_out"))
    evaluated_df = quality_rules.evaluate_quality(docs_df, forest).join(
        scored_df.filter("held_out"), "doc_id"
    )
    accuracy_df = evaluated_df.selectExpr(
        "avg(int(predicted = quality))",
        "avg(int(int(kept) = quality)) FILTER (WHERE NOT base_failed)",
    )
    assert min(accuracy_df.first()) >= 0.97


def test_shard_manifest_covers_every_document(spark, data):
    texts = dict(rows(read_table(spark, data, "documents"), "doc_id", "text"))
    for doc_id, size, checksum, strategy, shard, _, resized_shard in rows(
        queries.document_shards(spark, data)
    ):
        content = texts.pop(doc_id).encode()
        assert (size, checksum, strategy) == (
            len(content) + 1,
            zlib.crc32(content),
            "key",
        )
        assert 0 <= shard < 16 and resized_shard in (shard, 16)
    assert not texts


def write_corpus(spark, data_dir, documents, benchmark_items):
    with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, documents)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, quality int", []).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_null_id_rows_are_scored_but_not_held_out(spark, tmp_path):
    write_corpus(spark, tmp_path, [(None, None), (None, "some words")], [])
    scored_df = queries.quality_scores(spark, str(tmp_path))
    assert rows(scored_df) == [(None, False, 0, 0), (None, False, 0.5, 0)]


def test_pipeline_applies_every_stage_and_resumes_after_crash(
    spark, tmp_path, monkeypatch
):
    first, second, third, item = (generate_words(seed, 100) for seed in range(4))
    records = [(1, text(first)), (1, text(first)), (2, text(replace_words(first, 50)))]
    records += [
        (3, text(second, first[:60])),
        (4, text(third, item[:20])),
        (None, text(second)),
    ]
    write_corpus(
        spark, tmp_path, [*records, *enumerate(EDGE_CASE_TEXTS, 10)], [(1, text(item))]
    )
    output_dir = str(tmp_path / "stages")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, queries, "pack_documents")
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    inject_crash(monkeypatch, quality_rules, "fit_rules")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)

    expected = [(1, text(first)), (3, f"{text(second)} "), (4, f"{text(third)} ")]
    cleaned_df = spark.read.parquet(f"{output_dir}/decontamination")
    assert assert_columns_preserved(cleaned_df) == [*expected, records[-1]]
    counter = TokenCounter(queries.load_vocabulary())
    assert rows(packed_df, "doc_id", "n_tokens") == [
        (doc_id, counter.count(content)) for doc_id, content in expected
    ]

    retention_rows = rows(corpus_pipeline.retention(spark, str(tmp_path), output_dir))
    assert [doc_count for _, _, doc_count, _ in retention_rows] == [
        6 + len(EDGE_CASE_TEXTS),
        6,
        4,
        4,
        4,
    ]
    assert retention_rows[-1][-1] == sum(
        len(content.encode()) for _, content in [*expected, records[-1]]
    )


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert (
        rows(corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))) == []
    )
    cleaned_df = spark.read.parquet(str(tmp_path / "stages" / "decontamination"))
    assert cleaned_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]


def test_pipeline_rejects_output_dir_of_another_corpus(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    first_dir, second_dir, output_dir = (
        str(tmp_path / name) for name in ("first", "second", "stages")
    )
    write_corpus(spark, first_dir, [(1, "one")], [])
    write_corpus(spark, second_dir, [(2, "two")], [])
    corpus_pipeline.run(spark, first_dir, output_dir)
    assert rows(corpus_pipeline.run(spark, f"{first_dir}/", output_dir), "doc_id") == [
        (1,)
    ]
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run(spark, second_dir, output_dir)
