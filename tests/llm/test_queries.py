"""Tests for the corpus queries and pipeline, run against the sample tables."""

import hashlib
import re
import zlib
from collections import Counter
from statistics import fmean

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import md5

import corpus_pipeline
from panelworks.llm import chat, mixing, queries, queries_sql, stages
from tests.compare import assert_same_rows, read_table_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, mutate_text, junk, prose
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_token_counts import whole_text_encoder
from tests.test_scale import get_query_plan


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def sql_rows(tables, sql):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.register(name, pq.read_table(f"{tables}/{name}.parquet"))
        return connection.execute(sql).fetchall()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.rule_verdicts, queries_sql.RULE_VERDICTS),
        (queries.document_duplicates, queries_sql.DOCUMENT_DUPLICATES),
        (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES),
        (queries.hard_negative_triples, queries_sql.HARD_NEGATIVE_TRIPLES),
        (queries.filter_interactions, queries_sql.FILTER_INTERACTIONS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_same_rows(query(spark, tables), sql_rows(tables, sql))


def test_license_labels_are_superset_of_base_labels(spark, tables):
    rows = queries.license_labels(spark, tables).collect()
    assert_same_rows(
        [row[:6] for row in rows], sql_rows(tables, queries_sql.BASE_LICENSE_PHRASES)
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    expected_ids = {
        row["doc_id"]
        for row in read_table_rows(tables, "documents")
        if re.search("Licens|rights res", row["text"])
    }
    assert (
        {row.doc_id for row in rows if row.labels}
        == {row.doc_id for row in rows if row.score > 0}
        == expected_ids
    )


def test_packed_documents_match_tokenizer_output_with_minimal_padding(spark, tables):
    expected = []
    for document in read_table_rows(tables, "documents"):
        ids = np.array(
            [*whole_text_encoder(queries.PACKING_TOKENIZER)(document["text"] or ""), 2],
            "<u4",
        )
        ends = range(len(ids), 0, -1024)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    document["doc_id"],
                    piece,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )
    rows = queries.packed_documents(spark, tables).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        validate_and_count_sequences(rows, 1024)
        < 1.01 * sum(row.length for row in rows) / 1024
    )


def test_pages_round_trip_through_archives(spark, tables, tmp_path):
    pages = read_table_rows(tables, "pages")
    pages += [page | {"page_id": -1 - page["page_id"]} for page in pages[:100]]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    expected = []
    for page in pages:
        payload = page["html"].encode()
        max_id = max(
            other["page_id"] for other in pages if other["html"] == page["html"]
        )
        type_and_ref = (
            ("revisit", max_id)
            if len(payload) >= 1000 and max_id != page["page_id"]
            else ("response", None)
        )
        expected.append(
            (
                page["page_id"],
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_ref,
            )
        )
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_token_counts_match_whole_text_encoding(spark, tables):
    expected = []
    for document in read_table_rows(tables, "documents"):
        n_tokens = len(whole_text_encoder(queries.COUNTING_TOKENIZER)(document["text"]))
        expected.append(
            (
                document["doc_id"],
                len(document["text"].encode()),
                n_tokens,
                n_tokens > 4096,
            )
        )
    assert_same_rows(queries.document_token_counts(spark, tables), expected)


@pytest.mark.parametrize(
    ("module", "query"),
    [(chat, queries.rendered_conversations), (mixing, queries.source_schedule)],
)
def test_chat_and_mixing_plans_avoid_python_udfs_and_single_partition(
    spark, tables, monkeypatch, module, query
):
    plans, materialize = [], module.materialize
    monkeypatch.setattr(
        module,
        "materialize",
        lambda df, name: plans.append(get_query_plan(df)) or materialize(df, name),
    )
    result_df = query(spark, tables)
    forbidden = "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop|SinglePartition"
    assert (
        not re.search(forbidden, "".join([*plans, get_query_plan(result_df)]))
        and result_df.count() > 0
    )


def test_source_byte_shares_match_configured_weights(spark, tables):
    selected_df = queries.source_schedule(
        spark, tables, ["src0=0.7", "src1=0.3"]
    ).where("selected")
    sizes = dict(selected_df.groupBy("source").sum("n_bytes").collect())
    assert sizes.keys() == {"src0", "src1"} and sizes["src0"] / sum(
        sizes.values()
    ) == pytest.approx(0.7, abs=0.05)


def test_quality_classifier_agrees_with_unseen_labels(spark, tables):
    predicted = {
        row.doc_id: row.kept for row in queries.quality_scores(spark, tables).collect()
    }
    labels = read_table_rows(tables, "labels")
    assert fmean(predicted[row["doc_id"]] for row in labels if row["quality"]) > 0.99
    assert fmean(predicted[row["doc_id"]] for row in labels if not row["quality"]) < 0.1


def test_detects_toxicity_without_using_held_out_or_unmatched_labels(
    spark, tables, tmp_path
):
    rows = queries.toxicity_scores(spark, tables).collect()
    labels = read_table_rows(tables, "labels")
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    predicted = {row.doc_id: row.predicted for row in rows}
    confusion_matrix = Counter(
        (row["toxic"], predicted[row["doc_id"]])
        for row in labels
        if is_held_out(row["doc_id"])
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0] and confusion_matrix[0, 1] <= 1
    )
    corrupted_labels = [
        row | {"toxic": 1 - row["toxic"]} if is_held_out(row["doc_id"]) else row
        for row in labels
    ]
    corrupted_labels += [
        {"doc_id": -1 - i, "toxic": 1 if i % 9 else None} for i in range(300_000)
    ]
    schema = pq.read_schema(f"{tables}/labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(corrupted_labels, schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{tables}/documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), rows)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    clean = [prose(seed) for seed in range(199)] + [prose(199, 3_000)]
    duplicates = [
        clean[0],
        clean[0],
        mutate_text(clean[1], 1, 0),
        mutate_text(clean[199], 20, 0),
    ]
    texts = [
        *clean,
        *duplicates,
        prose(300, 30),
        *map(junk, range(40)),
        *EDGE_CASE_TEXTS,
    ]
    documents(spark, texts, ("hot",) * 8 + ("cool", None)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work")).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "work" / name / "attempt-1"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == list(queries.DOCUMENTS.columns) for df in stage_dfs)
    classified_ids, filtered_ids, deduped_ids, mixed_ids = (
        {row.doc_id for row in df.collect()} for df in stage_dfs
    )
    assert classified_ids & set(range(245)) == set(range(205))
    assert (filtered_ids, deduped_ids) == (set(range(204)), set(range(200)))
    assert deduped_ids > mixed_ids and all(
        doc_id % 10 < 8 for doc_id in deduped_ids - mixed_ids
    )
    assert {row.doc_id for row in packed} == mixed_ids and validate_and_count_sequences(
        packed, 1024
    )
    token_ids = np.frombuffer(
        b"".join(row.ids for row in sorted(packed) if row.doc_id == 199), "<u4"
    )
    assert token_ids.tolist() == [
        *whole_text_encoder(queries.PACKING_TOKENIZER)(clean[199]),
        2,
    ]


def test_every_prefix_of_packed_output_preserves_source_mix(
    spark, tmp_path, monkeypatch
):
    def compute_max_deviation(mix_stage):
        packed = stages.run_stages(
            spark, str(tmp_path), [("mix", mix_stage), ("pack", stages.pack_sequences)]
        ).collect()
        token_counts = np.zeros((validate_and_count_sequences(packed, 1024), 3))
        for row in packed:
            token_counts[row.sequence_id, sources[row.doc_id]] += row.length
        cumulative = token_counts.cumsum(axis=0)
        return np.abs(
            cumulative
            - np.outer(cumulative.sum(axis=1), cumulative[-1] / token_counts.sum())
        ).max()

    def mix_in_hash_order(spark, docs_df, tables):
        return stages.mix_to_weights(spark, docs_df, tables).orderBy(md5("text"))

    monkeypatch.setattr(stages, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(stages, "WINDOW_PIECES", 100)
    sources = [min(i % 6, 2) for i in range(3000)]
    texts = [prose(i, 20 + i % 70) for i in range(3000)]
    documents(spark, texts, list(map(str, sources))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        compute_max_deviation(stages.mix_to_weights)
        < 3 * 1024
        < compute_max_deviation(mix_in_hash_order)
    )


def test_stages_preserve_colliding_columns_and_only_dedup_drops_duplicates(spark):
    names = [
        "kept",
        "quality_score",
        "rejected_by",
        "component_id",
        "id",
        "slot",
        "row",
        "size",
        "length",
    ]
    df = documents(spark, [prose(1), prose(2)]).selectExpr(
        "*", *(f"'{name}' AS {name}" for name in names)
    )
    df = (
        df.union(df)
        .union(df.selectExpr("NULL", "text", "NULL", "NULL", "NULL", *names))
        .cache()
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert_same_rows(
            stage(spark, df, ""),
            df.distinct() if stage is stages.keep_one_of_near_copies else df,
        )
    assert stages.pack_sequences(spark, df, "").count() == 6


def test_stages_reduce_batch_sizes_unless_set_in_session_conf(spark):
    session, (arrow_bytes_key, parquet_rows_key) = (
        spark.newSession(),
        stages.TEXT_BATCH_CONF,
    )
    session.conf.set(parquet_rows_key, "77")
    assert (
        stages.keep_passing_rules(
            session, documents(session, [prose(1), None]), ""
        ).count()
        == 1
    )
    assert (session.conf.get(arrow_bytes_key), session.conf.get(parquet_rows_key)) == (
        "4m",
        "77",
    )


def test_pipeline_and_toxicity_query_handle_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    queries.LABELS.empty(spark).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert queries.toxicity_scores(spark, str(tmp_path)).collect() == []


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, small_tables, tables, tmp_path
):
    def keep_short_docs(spark, docs_df, tables):
        return docs_df.where("n_chars < 2000")

    def failing_stage(spark, docs_df, tables):
        return docs_df.where("raise_error('stopped by the test ' || doc_id) IS NULL")

    with pytest.raises(Exception, match="stopped by the test"):
        stages.run_stages(
            spark,
            small_tables,
            [("first", keep_short_docs), ("second", failing_stage)],
            str(tmp_path),
        )
    resumed_df = stages.run_stages(
        spark,
        small_tables,
        [("first", failing_stage), ("second", keep_short_docs)],
        str(tmp_path),
    )
    assert resumed_df.count() == sum(
        row["n_chars"] < 2000 for row in read_table_rows(small_tables, "documents")
    )
    with pytest.raises(ValueError, match="other documents"):
        stages.run_stages(
            spark,
            tables,
            [("first", failing_stage), ("second", failing_stage)],
            str(tmp_path),
        )
