"""End-to-end tests for the pipeline on a corpus with injected defects, and for the built-in queries."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tabassay.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_labelled_texts,
    generate_prose,
)

EXPECTED_COLUMNS = {
    queries.quality_rules: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    queries.nearest_embeddings: "query_id rank vec_id score",
    queries.near_duplicates: "doc_id n_shingles component_id kept",
    queries.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.token_shards: "doc_id start n_tokens ids_crc32",
    queries.line_dedup: "doc_id n_lines n_dropped kept_sha256",
    queries.sentence_pieces: "doc_id n_pieces piece_ids decoded_crc32 round_trip",
    queries.page_texts: "page_id url text n_chars",
    queries.packed_sequences: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    corpus_pipeline.run: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
}


def write_tables(
    spark, data_dir, texts: list, labels: np.ndarray, ids: list | None = None
) -> str:
    pq.write_table(
        documents(spark, texts, ids).toArrow(), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": np.arange(len(labels)), "quality": labels}),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_its_injected_defects(
    spark, generator, tmp_path, library_ids
):
    texts, labels = generate_labelled_texts(generator, 200)
    clean_texts = dict(
        zip(np.flatnonzero(labels).tolist(), np.array(texts)[labels == 1].tolist())
    )
    bodies = {300 + i: generate_prose(generator, 150) for i in range(12)}
    injected_docs = [
        *((doc_id, f"{body}\nAll rights reserved") for doc_id, body in bodies.items()),
        (400, bodies[300].replace(" ", " extra ", 1)),
        (401, bodies[301]),
        (302, bodies[302]),
        (402, generate_prose(generator, 100).replace(" ", "$$$ ")),
        (403, "again and again " * 50),
        (None, None),
        *enumerate(EDGE_CASE_TEXTS, 500),
        *enumerate([generate_prose(generator, 90)] * 10, 600),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        texts + [text for _, text in injected_docs],
        labels,
        [*range(200), *(i for i, _ in injected_docs)],
    )

    docs_df, ids_by_stage = queries.read_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        assert spark.read.parquet(f"{data_dir}/{name}").dtypes == docs_df.dtypes
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())
    assert ids_by_stage["quality_rules"] == Counter(
        [*range(200), *bodies, 400, 401, 302, 402, *range(600, 610)]
    )
    assert ids_by_stage["quality_classifier"] == Counter(
        [*clean_texts, *bodies, 400, 401, 302, *range(600, 610)]
    )
    assert ids_by_stage["line_dedup"] == Counter([*clean_texts, *bodies, 400, 401, 302])
    assert sorted(
        map(tuple, docs_df.select("doc_id", "text", "n_chars").collect())
    ) == [(doc_id, text, len(text)) for doc_id, text in (clean_texts | bodies).items()]
    token_counts_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(library_ids(text)) + 1
        for doc_id, text in (clean_texts | bodies).items()
    }


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, generator, tmp_path):
    data_dir = write_tables(spark, tmp_path, *generate_labelled_texts(generator, 60))
    edge_case_df = documents(
        spark, EDGE_CASE_TEXTS * 2, ids=[None, *range(1, len(EDGE_CASE_TEXTS))] * 2
    )
    assert set(
        corpus_pipeline.apply_quality_classifier(
            spark, edge_case_df, data_dir
        ).collect()
    ) <= set(edge_case_df.collect())
    assert Counter(
        corpus_pipeline.remove_shared_lines(spark, edge_case_df, data_dir).collect()
    ) == Counter(edge_case_df.collect())
    assert (
        corpus_pipeline.pack_sequences(spark, edge_case_df, data_dir)
        .where("start = 0")
        .count()
        == edge_case_df.count()
    )


def test_held_out_labels_do_not_leak_into_classifier(
    spark, generator, tmp_path_factory
):
    texts, labels = generate_labelled_texts(generator, 90)
    baseline_df = queries.quality_scores(
        spark, write_tables(spark, tmp_path_factory.mktemp("plain"), texts, labels)
    ).orderBy("doc_id")
    flipped_labels = labels ^ np.array([row.held_out for row in baseline_df.collect()])
    flipped_df = queries.quality_scores(
        spark,
        write_tables(spark, tmp_path_factory.mktemp("flipped"), texts, flipped_labels),
    )
    assert (flipped_labels != labels).sum() > 20
    assert [
        row.score for row in flipped_df.orderBy("doc_id").collect()
    ] == pytest.approx([row.score for row in baseline_df.collect()])


def test_line_dedup_matches_equivalent_sql(spark, texts, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        [*texts, *(f"{i}\n\tShared line \n" for i in range(10))],
        np.zeros(0, np.int32),
    )
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')"
        )
        expected = conn.sql(queries.get_equivalent_sql("line_dedup")).fetchall()
    assert sorted(map(tuple, queries.line_dedup(spark, data_dir).collect())) == sorted(
        expected
    )


@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_columns(spark, tmp_path, query):
    embeddings_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    pages_schema = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    )
    pq.write_table(embeddings_schema.empty_table(), tmp_path / "embeddings.parquet")
    pq.write_table(pages_schema.empty_table(), tmp_path / "pages.parquet")
    result_df = query(spark, write_tables(spark, tmp_path, [], np.zeros(0, np.int32)))
    assert result_df.collect() == [] and " ".join(result_df.columns).startswith(
        EXPECTED_COLUMNS[query]
    )
