"""Helpers for building small test corpora. All words and documents are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ne su ta ri vo pé zü an el".split()
# Names that could collide with the operators' internal columns.
CLASHING_COLUMNS = "key row rest lot block shard node root sketch seed item vector score label length n_words id a.b".split()
EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "🪙 é 中文 text", "!!! ???"]


def words(seed, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed, count: int) -> str:
    """Generate `count` words of text, with eleven words per sentence and four sentences per line."""
    separators = {10: ". ", 21: ". ", 32: ". ", 43: ".\n"}
    return "".join(
        word + separators.get(index % 44, " ")
        for index, word in enumerate(words(seed, count))
    ).strip()


def replace_random_words(text: str, seed, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    tokens, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(tokens)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CLASHING_COLUMNS
            if name not in rows.columns
        ),
    )


def make_documents_df(spark, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, with extra columns that must not affect an operator."""
    return with_clashing_columns(table(spark, "doc_id bigint, text string", rows))


def table(spark, columns: str, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), columns).coalesce(2)


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_parquet_rows(
    data_dir: Path, name: str, rows: list[tuple], **columns: pa.DataType
) -> None:
    records = [dict(zip(columns, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(columns)), data_dir / f"{name}.parquet"
    )


def label_connected_components(count: int, edges) -> list[int]:
    """Label each node in `range(count)` with the smallest node ID in its connected component."""
    components = [{node} for node in range(count)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for member in components[dst]:
                components[member] = components[src]
    return list(map(min, components))
