"""Exact token counts, computed by an Arrow function that returns only lengths."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from panelworks.llm.batches import Kernel, with_kernel_columns
from panelworks.llm.encoders import ENCODER_BATCH_BYTES, Encoder, load_vocabulary


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    text_col: str = "text",
    batch_bytes: int = ENCODER_BATCH_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text using the ``tokenizer`` file. Requires no shuffle.

    Texts are batched by size (about ``batch_bytes``) rather than by row count, and split at spaces that no token spans,
    so tokenizer time and memory do not depend on the length of individual texts. A segment with no such space is
    encoded in one piece. Token ids never leave the Python worker.

    Null and empty texts have 0 tokens. Duplicate rows are each counted, empty input gives empty output, and an existing
    ``n_tokens`` column is overwritten.
    """
    vocabulary = load_vocabulary(tokenizer)

    def make_kernel() -> Kernel:
        encoder = Encoder(vocabulary)
        return lambda texts: {"n_tokens": encoder.lengths(texts)}

    return with_kernel_columns(
        documents, text_col, make_kernel, {"n_tokens": pa.int64()}, batch_bytes
    )
