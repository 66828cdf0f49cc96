"""Stages of the corpus pipeline. Each stage consumes the output of the previous one.

All but the last preserve their input columns, regardless of name. Every stage accepts nulls in any column, texts of any
length, duplicate rows and empty input, with the behavior documented by its operator. ``tables`` is the input table
directory, which none of these stages uses.

Each stage applies the ``TEXT_BATCH_CONF`` settings to the session unless they are already set.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
)

from panelworks.folders import Folder, scratch_path, write_table
from panelworks.llm.batches import pack_row
from panelworks.llm.minhash_dedup import MinHashSettings, drop_near_duplicates
from panelworks.llm.mixing import mix_sources, tempered_weights
from panelworks.llm.packing import WINDOW_PIECES, pack_documents
from panelworks.llm.quality_classifier import fit_quality_model, score_quality
from panelworks.llm.quality_rules import apply_cascade, plan_cascade
from panelworks.llm.queries import (
    BLOCK_BYTES,
    DOCUMENTS,
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
)
from panelworks.sources.tables import read_table

NEAR_DUPLICATE_SETTINGS = MinHashSettings(shingle_words=5, threshold=0.8)
RUN_FILE = "run.json"
# Spark's default batch sizes suit small rows. With full documents, each task would buffer several 64 MB copies off-heap
# while sending them to Python, and 4,096 texts at a time on the JVM heap.
TEXT_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def configure_text_batches(spark: SparkSession) -> None:
    """Apply any unset ``TEXT_BATCH_CONF`` options. They are not restored, because stages are evaluated lazily."""
    for name, value in TEXT_BATCH_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def _filter_kept(
    docs: DataFrame, classify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    row_struct, unpacked = pack_row(docs)
    return classify(docs.select(row_struct, "text")).filter("kept").select(*unpacked)


def keep_classified_good(
    spark: SparkSession, docs: DataFrame, tables: str
) -> DataFrame:
    """Train a quality classifier on ``docs`` and drop those scoring below 0.5, including null and empty texts."""
    configure_text_batches(spark)
    return _filter_kept(docs, lambda df: score_quality(df, fit_quality_model(df)))


def keep_passing_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail a standard quality rule, including null and empty texts."""
    configure_text_batches(spark)
    return _filter_kept(docs, lambda df: apply_cascade(df, plan_cascade(df)))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, tables: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Documents with no words or no id are kept."""
    configure_text_batches(spark)
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SETTINGS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Interleave sources by byte count, downsampling any dominant source to its target weight.

    The output row order is the mixing schedule. Null sources are treated as a single source.
    """
    configure_text_batches(spark)
    row_struct, unpacked = pack_row(docs)
    sized = docs.select(
        row_struct, "doc_id", "source", octet_length("text").alias("n_bytes")
    )
    return mix_sources(
        sized, tempered_weights(sized, size="n_bytes"), BLOCK_BYTES, size="n_bytes"
    ).select(*unpacked)


def _row_order(docs: DataFrame) -> Column:
    """Return a sort key for the original write order, or for the current order if ``docs`` is not file-backed."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    # Spark names part files by task number and a per-task file counter, but does not read them back in that order.
    file_numbers = (
        regexp_extract(metadata["file_name"], r"^part-(\d+).*c(\d+)\.", group)
        for group in (1, 2)
    )
    return array(
        *(number.try_cast("int") for number in file_numbers), metadata["row_index"]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Return each document piece with its sequence, offset and token ``ids``. A null or empty text yields an end token.

    Sequences follow document order window by window, so reading them by id reproduces the mixing schedule.
    """
    configure_text_batches(spark)
    packed = pack_documents(
        docs,
        PACKING_TOKENIZER,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        order=_row_order(docs),
        window_pieces=WINDOW_PIECES,
    )
    return packed.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def _register_run(root: Folder, docs: DataFrame, stages: Sequence[Stage]) -> None:
    """Record a new run's input fingerprint, stages and settings. Raise if ``root`` contains a different run."""
    checksum_expr = "sum(CAST(xxhash64(*) AS decimal(38, 0)))"
    settings = (
        NEAR_DUPLICATE_SETTINGS,
        BLOCK_BYTES,
        PACKING_TOKENIZER,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        WINDOW_PIECES,
    )
    metadata = {
        "documents": list(
            docs.selectExpr("count(*)", f"string({checksum_expr})").first()
        ),
        "stages": [name for name, _ in stages],
        "settings": repr(settings),
    }
    if not root.names():
        root.create(RUN_FILE, json.dumps(metadata))
    saved_metadata = (
        json.loads(root.read_text(RUN_FILE)) if root.exists(RUN_FILE) else {}
    )
    if changed_keys := [
        name for name in metadata if saved_metadata.get(name) != metadata[name]
    ]:
        raise ValueError(
            f"{root.path} holds a run with other {' and '.join(changed_keys)}; name a new folder"
        )


def run_stages(
    spark: SparkSession,
    tables: str,
    stages: Sequence[Stage],
    work_dir: str | None = None,
) -> DataFrame:
    """Apply ``stages`` to the documents, checkpointing each output to Parquet and reading it back for the next stage.

    If ``work_dir`` is given, checkpoints are kept there and an interrupted run resumes after its last completed stage.
    Resuming requires the same documents, stages and settings.
    """
    root = Folder(spark, work_dir or scratch_path(spark, "corpus"))
    docs = read_table(spark, tables, DOCUMENTS)
    if work_dir:
        _register_run(root, docs, stages)
    for name, stage in stages:
        stage_dir = Folder(spark, f"{root.path}/{name}")
        if completed_attempts := stage_dir.subfolders_with("_SUCCESS"):
            docs = spark.read.parquet(f"{stage_dir.path}/{completed_attempts[0]}")
        else:
            docs = write_table(
                stage(spark, docs, tables),
                f"{stage_dir.path}/attempt-{len(stage_dir.names()) + 1}",
            )
    return docs
