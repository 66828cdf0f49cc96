"""Turn raw documents into packed training sequences: classify, filter, deduplicate, mix and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelworks.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_classified_good),
    ("quality_rules", stages.keep_passing_rules),
    ("minhash_near_dedup", stages.keep_one_of_near_copies),
    ("source_mixing", stages.mix_to_weights),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``. Set ``work_dir`` to make an interrupted run resumable."""
    return stages.run_stages(spark, sf_dir, STAGES, work_dir)
