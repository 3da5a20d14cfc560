"""Deterministic, size-limited sampling for training models that are then applied to the full dataset."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from ratehouse.llm.words import sanitize_text
from ratehouse.operators.frames import aggregate_by


def hash_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows with distinct `key_col` values. Keys are chosen by hash, independent of partitioning."""
    normalized_hash = shiftrightunsigned(xxhash64(key_col), 11) / 2.0**53
    # Prefilter so the task that applies the limit receives about 2 * max_rows rows, regardless of partition count.
    candidates = df.where(normalized_hash < (2 * max_rows + 100) / max(df.count(), 1))
    return candidates.dropDuplicates([key_col]).orderBy(normalized_hash).limit(max_rows)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
) -> tuple[pa.Array, np.ndarray]:
    """Collect up to `max_documents` untruncated texts, totalling at most `max_bytes`, and their binary labels.

    Rows with a null id or a label other than 0 or 1 are skipped. Duplicate ids are resolved by taking the maximum
    label and the maximum text.
    """
    valid_labels = labels.selectExpr("doc_id", f"int(`{label_col}`) AS label").where(
        "label IN (0, 1)"
    )
    matched_labels = aggregate_by(valid_labels, ["doc_id"], "max(label) AS label").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = broadcast(hash_sample(matched_labels, "doc_id", max_documents))
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("text", sanitize_text())
    )
    sample = (
        aggregate_by(texts, ["doc_id", "label"], "max(text) AS text")
        .where(octet_length("text") <= max_bytes)
        .selectExpr(
            "text",
            "label",
            "sum(octet_length(text)) OVER (ORDER BY xxhash64(doc_id)) AS bytes",
        )
        .where(col("bytes") <= max_bytes)
        .toArrow()
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
