"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its result is
written as Parquet to the cluster's shared storage and read back, so losing an executor recomputes at most part of
one stage. All stages except the last preserve their input columns, regardless of column names. Null text is
treated as empty, ids may be null or duplicated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from ratehouse.llm.decontamination import drop_contaminated
from ratehouse.llm.minhash_dedup import drop_near_duplicates
from ratehouse.llm.packing import pack_pieces
from ratehouse.llm.quality import drop_low_quality
from ratehouse.llm.queries import (
    MIN_SCORE,
    SEQUENCE_TOKENS,
    checksummed_pieces,
    build_quality_model,
    read_table,
)
from ratehouse.llm.substring_dedup import remove_repeated_passages
from ratehouse.session import build_session, write_scratch_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on `labels`. Without labels, keep all documents."""
    return drop_low_quality(docs, build_quality_model(docs, sf_dir), MIN_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate 35-word spans, update `n_chars`, and drop documents whose words were all removed."""
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    columns = (
        updated_columns.get(name, col("row")[name]).alias(name) for name in docs.columns
    )
    return deduped_df.where("n_removed = 0 OR n_removed < n_words").select(*columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any `benchmark` item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning one row per chunk with its position and token `ids`."""
    packed_df = pack_pieces(checksummed_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input",
        help="folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
