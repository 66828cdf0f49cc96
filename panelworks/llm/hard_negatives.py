"""Mine hard negatives for contrastive training: rows with a different label that score close to a positive.

Rows scoring almost as high as the positive, or higher, are likely mislabelled, while those far below it provide no
training signal. Each anchor-positive pair therefore defines a score window proportional to the positive's score and
selects the top-k rows within it. Both searches are exact and use the blocks and zone maps from ``vector_blocks``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr

from panelworks.folders import materialize, scratch_path
from panelworks.llm.batches import column
from panelworks.llm.vector_blocks import BlockIndex, BlockLayout
from panelworks.llm.zone_maps import UNBOUNDED

_MAX_COMPONENT = 2**31 - 1


@dataclass(frozen=True)
class MiningSettings:
    """Configuration for hard negative mining.

    Attributes:
        positives: Number of top-scoring same-label rows to pair with each anchor.
        negatives: Maximum number of negatives per anchor-positive pair.
        least_percent: Minimum score of a negative, as a percentage of the positive's score.
        most_percent: Maximum score of a negative, as a percentage of the positive's score.
        scale: Quantization scale. Each component x becomes floor(scale * x), so scores are integers and ties are exact.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: float = 256
    layout: BlockLayout = BlockLayout()

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.least_percent <= self.most_percent <= 100
        ):
            raise ValueError(
                "counts must be positive, and percentages must rise from 0 to at most 100"
            )


def _prepare_embeddings(df: DataFrame, scale: float) -> DataFrame:
    """Drop invalid rows and deduplicate by ``id``, returning a quantized ``vector``, hashed ``label`` and ``is_anchor``."""
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    clamped = f"least(greatest(x * {scale}D, -{_MAX_COMPONENT}), {_MAX_COMPONENT})"
    min_record = expr(
        f"min(struct(label, transform(vector, x -> int(floor({clamped}))) AS vector)) AS first"
    )
    valid_df = df.filter(f"id IS NOT NULL AND label IS NOT NULL AND {is_finite}")
    deduped_df = valid_df.groupBy("id").agg(
        min_record, bool_or("is_anchor").alias("is_anchor")
    )
    return deduped_df.selectExpr(
        "id", "xxhash64(first.label) AS label", "first.vector", "is_anchor"
    )


def _percent_of(score: str, percent: int) -> str:
    """Build a SQL expression for ``floor(score * percent / 100)`` that avoids intermediate overflow."""
    remainder = f"pmod({score}, 100)"
    return f"(({score} - {remainder}) div 100 * {percent} + {remainder} * {percent} div 100)"


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Mine training triplets for the rows matching ``is_anchor``, using all rows as candidates.

    Candidates are ranked by descending inner product with the anchor, with ties broken by ascending id. An anchor's
    positives are the top rows with the same label, excluding itself. Each positive's negatives are the top rows with a
    different label and a score within its window (inclusive). Returns ``anchor_id``, ``positive_id``, ``rank``
    (1-based), ``negative_id``, ``positive_score`` and ``negative_score``. Pairs with no negatives are omitted,
    including those whose positive scores below zero, since their window is empty.

    Rows with a null id, label or vector, or a null, NaN or infinite component, are dropped. Short or empty vectors are
    zero-padded. Rows are deduplicated by id, keeping the smallest (label, vector). Labels may have any orderable type,
    other columns are ignored, and empty input produces empty output. Vectors large enough to overflow a 64-bit score
    are rejected before searching.
    """
    input_df = embeddings.select(
        column(id_column).cast("bigint").alias("id"),
        column(label_column).alias("label"),
        column(vector_column).cast("array<double>").alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    vectors_df = materialize(_prepare_embeddings(input_df, settings.scale), "vectors")
    index = BlockIndex.write(
        vectors_df.drop("is_anchor"),
        scratch_path(vectors_df.sparkSession, "blocks"),
        settings.layout,
    )
    anchors_df = vectors_df.filter("is_anchor").drop("is_anchor")

    unbounded_window = f"array(struct(0L AS window, -{UNBOUNDED}L AS low, {UNBOUNDED}L AS high)) AS windows"
    positives_df = index.search(
        anchors_df.selectExpr("*", unbounded_window),
        settings.positives,
        same_label=True,
    )
    positives_df = materialize(
        positives_df.selectExpr("query_id", "id AS window", "score AS positive_score"),
        "positives",
    )

    lower_bound = f"-{_percent_of('-positive_score', settings.least_percent)}"
    upper_bound = _percent_of("positive_score", settings.most_percent)
    windows_df = positives_df.groupBy(col("query_id").alias("id")).agg(
        expr(
            f"collect_list(struct(window, {lower_bound} AS low, {upper_bound} AS high)) AS windows"
        )
    )
    negatives_df = index.search(
        materialize(anchors_df.join(windows_df, "id"), "windows"),
        settings.negatives,
        same_label=False,
    )
    return negatives_df.join(positives_df, ["query_id", "window"]).selectExpr(
        "query_id AS anchor_id",
        "window AS positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
