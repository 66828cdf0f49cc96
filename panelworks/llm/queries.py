"""Run each operator on a full table with production settings. ``tables`` is the directory of ``NAME.parquet`` inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, length, sha1

from panelworks.folders import materialize, resolve_run_folder
from panelworks.llm.chat import render_conversations
from panelworks.llm.embedding_dedup import EmbeddingSettings, embedding_components
from panelworks.llm.filter_audit import audit_standard_filters
from panelworks.llm.hard_negatives import mine_hard_negatives
from panelworks.llm.license_templates import BASE_PHRASES
from panelworks.llm.licenses import scan_licenses
from panelworks.llm.minhash_dedup import MinHashSettings, near_duplicate_components
from panelworks.llm.mixing import OTHER_SOURCES, schedule_sources, tempered_weights
from panelworks.llm.packing import pack_pieces, tokenize_into_pieces
from panelworks.llm.quality_classifier import fit_quality_model, score_quality
from panelworks.llm.quality_rules import apply_cascade, plan_cascade
from panelworks.llm.token_counts import count_tokens
from panelworks.llm.toxicity import (
    sample_toxic_examples,
    fit_toxicity_model,
    score_toxicity,
)
from panelworks.llm.warc import PAGE_ID_FIELD, read_warc, resolve_revisits, write_warc
from panelworks.sources.store import Table
from panelworks.sources.tables import read_table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
BLOCK_BYTES = 16 << 10
FOLDS = 5


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into as few 1,024-token sequences as possible, returning piece positions and checksums."""
    pieces = tokenize_into_pieces(
        read_table(spark, tables, DOCUMENTS),
        PACKING_TOKENIZER,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def archived_pages(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    largest_record: int = 2**31 - 1,
) -> DataFrame:
    """Write all pages as WARC records, then read them back and return each page's record metadata.

    ``largest_record`` is the reader's record size limit. It defaults to Spark's maximum size for a single value.
    """
    warc_dir = resolve_run_folder(spark, work_dir, "warc")
    write_warc(read_table(spark, tables, PAGES), warc_dir)
    records = read_warc(spark, warc_dir, largest_record=largest_record).select(
        col("fields")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    return resolve_revisits(
        materialize(records, "records"), ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def rendered_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Drop conversations that are a prefix of a longer one, and render the rest with their loss spans."""
    return render_conversations(read_table(spark, tables, CONVERSATIONS))


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the quality rule cascade to every document, including the counts used by the two base rules."""
    documents = read_table(spark, tables, DOCUMENTS)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_cascade(documents, plan_cascade(documents), report=count_columns)
    base_failed = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed"
    return evaluated.selectExpr("doc_id", *count_columns, base_failed, "kept")


def source_schedule(
    spark: SparkSession, tables: str, weights: Sequence[str] | None = None
) -> DataFrame:
    """Assign every document a slot in a byte-weighted source mixture, and flag whether it is selected.

    ``weights`` are targets such as ``web=0.7 books=0.2 *=0.1``, where ``*`` matches all other sources. By default a
    source's weight is its size in bytes or, if above average, the geometric mean of its size and the average size.
    """
    sizes = read_table(spark, tables, DOCUMENTS).selectExpr(
        "doc_id", "source", "octet_length(text) AS n_bytes"
    )
    sizes = materialize(sizes, "sizes")
    pairs = (weight.rpartition("=") for weight in weights or ())
    explicit_weights = {
        OTHER_SOURCES if name == "*" else name: float(value) for name, _, value in pairs
    }
    return schedule_sources(
        sizes,
        explicit_weights or tempered_weights(sizes, size="n_bytes"),
        BLOCK_BYTES,
        size="n_bytes",
    )


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components of embeddings linked by a cosine similarity of at least 0.9."""
    return embedding_components(
        spark.read.parquet(f"{tables}/embeddings.parquet"),
        EmbeddingSettings(threshold=0.9),
    )


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.85 on three-word shingles."""
    settings = MinHashSettings(shingle_words=3, threshold=0.85)
    return near_duplicate_components(read_table(spark, tables, DOCUMENTS), settings)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 4,096-token context window."""
    return count_tokens(
        read_table(spark, tables, DOCUMENTS), COUNTING_TOKENIZER
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0L) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train the quality classifier from heuristic votes alone, and score every document."""
    documents = read_table(spark, tables, DOCUMENTS)
    return score_quality(documents, fit_quality_model(documents)).select(
        "doc_id", "quality_score", "kept"
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train the toxicity classifier on four folds of the documents, and score all five.

    Neither labels nor text from the held-out fold are used in training. Negative labels are used only to estimate the
    class prior. Null labels and labels with no matching document are ignored.
    """
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    documents = read_table(spark, tables, DOCUMENTS)
    labels = read_table(spark, tables, LABELS).filter(~held_out)
    labels = materialize(labels.join(documents, "doc_id", "left_semi"), "labels")
    prior = labels.selectExpr(
        "(count_if(toxic = 1) + 1) / (count(toxic) + 10)"
    ).first()[0]
    positives = sample_toxic_examples(
        documents, labels.filter("toxic = 1").select("doc_id")
    )
    scored = score_toxicity(
        documents, fit_toxicity_model(positives, documents.filter(~held_out), prior)
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5)").alias("predicted"),
    )


def hard_negative_triples(
    spark: SparkSession, tables: str, anchor_every: int = 100
) -> DataFrame:
    """Mine positives and hard negatives from all embeddings for anchors whose id is a multiple of ``anchor_every``."""
    return mine_hard_negatives(
        spark.read.parquet(f"{tables}/embeddings.parquet"),
        col("vec_id") % anchor_every == 0,
    )


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """Report removal counts and labelled documents lost per language, for five filters in all 120 orderings."""
    return audit_standard_filters(
        read_table(spark, tables, DOCUMENTS), read_table(spark, tables, LABELS)
    )


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the licenses named or quoted in each document, with match positions for the three base phrases."""
    base_template_names = [template.name for template in BASE_PHRASES]
    scanned = scan_licenses(read_table(spark, tables, DOCUMENTS))
    return scanned.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(base_template_names)),
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )
