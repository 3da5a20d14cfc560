"""Queries that run the operators with production settings on a folder of `<table>.parquet` inputs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from ratehouse.llm.chat import CHAT_ML, format_conversations, parse_turns
from ratehouse.llm.decontamination import flag_contaminated
from ratehouse.llm.embedding_dedup import find_near_duplicate_vectors
from ratehouse.llm.html_extraction import extract_main_text, train_block_labeller
from ratehouse.llm.minhash_dedup import find_near_duplicate_classes
from ratehouse.llm.packing import pack_pieces, tokenize_into_pieces
from ratehouse.llm.quality import QualityModel, score_quality, train_quality_model
from ratehouse.llm.substring_dedup import remove_repeated_passages
from ratehouse.llm.tokenizer import Encoder
from ratehouse.llm.toxicity import score_toxicity, train_toxicity_model
from ratehouse.operators.frames import ensure_parallelism

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
MIN_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_vocabulary_path(folder: str | None = None) -> str:
    """Return the path to the production vocabulary in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _in_quality_holdout() -> Column:
    return _in_fold(0, 5)


def _select_predictions(
    scored: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def build_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train the quality classifier on the labels in `folder`, excluding the 20% holdout set."""
    return train_quality_model(
        docs,
        read_table(docs.sparkSession, folder, "labels").where(~_in_quality_holdout()),
    )


def checksummed_pieces(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add a CRC-32 checksum of each piece's token ids."""
    encoder = Encoder.from_file(
        docs.sparkSession, get_vocabulary_path(tokenizer_folder), END_OF_DOCUMENT_ID
    )
    return tokenize_into_pieces(docs, encoder, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns parsed from the output and the text included in the training loss."""
    examples = format_conversations(turns, CHAT_ML).withColumns(
        {
            "turns": parse_turns(col("text"), CHAT_ML),
            "trained": CHAT_ML.unescaped(
                expr("array_join(filter(segments, segment -> segment.loss).text, '')")
            ),
        }
    )
    return examples.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, it -> concat(it.role, '\n', it.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
        "fault",
        "fault_turn",
    )


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing menus, notices, ads, comments and markup."""
    pages = read_table(spark, folder, "pages")
    texts = extract_main_text(ensure_parallelism(pages), train_block_labeller(pages))
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a classifier trained without the 20% holdout set."""
    docs = read_table(spark, folder, "documents")
    return _select_predictions(
        score_quality(ensure_parallelism(docs), build_quality_model(docs, folder)),
        _in_quality_holdout(),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, in any order."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find each vector's near-duplicate links and connected component at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 5-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_classes(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity and find its offending sentences. Training excludes the 25% holdout set."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    return _select_predictions(
        score_toxicity(ensure_parallelism(docs), model), held_out, "offending"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack tokenized documents into 4096-token sequences and return the position of each piece."""
    pieces = checksummed_pieces(
        ensure_parallelism(read_table(spark, folder, "documents"))
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, count the words covered by duplicate 35-word windows and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text_sql = (
        r"trim(regexp_replace(text, r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]', ' '))"
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_sql}, 256) AS kept_sha256",
    )
