"""Vectorised tokenisation. Expensive operations run once per distinct word, and the rest on numeric arrays."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from ratehouse.llm.arrays import (
    lengths_to_offsets,
    slices_by_budget,
    concat_ranges,
    segment_sums,
)
from ratehouse.llm.memory import returning_memory

WHITE_SPACE = b" \t\n\v\f\r"
_CHUNK_BYTES = 2 << 20


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def row_key(id_column: str = "doc_id") -> Column:
    """Build an (id, text hash) key that handles null or duplicate ids and spreads duplicate texts across tasks."""
    return struct(
        col(id_column).cast("bigint").alias("id"),
        xxhash64(sanitize_text()).alias("text_hash"),
    )


def text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, about 2 MB each, so that task memory does not depend on Spark's batch size."""
    return slices_by_budget(pc.binary_length(texts).to_numpy() + 1024, _CHUNK_BYTES)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str | Column = "text",
) -> Column:
    """Apply `func` to a sanitised text column as an Arrow UDF, one chunk of whole texts at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        with returning_memory():
            return pa.concat_arrays(
                [func(texts[chunk]) for chunk in text_chunks(texts)]
            )

    return arrow_udf(apply_in_chunks, return_type)(sanitize_text(column))


def bytes_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that occur in `values`."""
    lookup = np.zeros(256, bool)
    lookup[list(values)] = True
    return lookup[data]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text i consists of `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace, without normalisation."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(tokens.value_lengths().to_numpy()),
        )._filled()

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def lower(self) -> "Words":
        return self._respelled(pc.utf8_lower(self.vocabulary))

    def plain(self) -> "Words":
        """Lowercase the words and strip punctuation and symbols, dropping any word that becomes empty."""
        return self._respelled(
            pc.replace_substring_regex(
                pc.utf8_lower(self.vocabulary), r"[^\pL\pM\pN]+", ""
            )
        )

    def only(self, vocabulary_mask: np.ndarray) -> "Words":
        """Filter each text to the words selected by `vocabulary_mask`."""
        token_mask = vocabulary_mask[self.ids]
        return Words(
            self.vocabulary,
            self.ids[token_mask],
            lengths_to_offsets(segment_sums(token_mask, self.bounds)),
        )

    def digests(self) -> np.ndarray:
        """Return two rows of independent 64-bit hashes, with one column per vocabulary entry."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, word_bytes)), np.uint64)
            .reshape(-1, 2)
            .T.copy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word of every text."""
        return self.digests()[0][self.ids]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each n-gram of `size` words within a text, and the n-gram count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def _respelled(self, new_vocabulary: pa.Array) -> "Words":
        encoded = new_vocabulary.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.ids], self.bounds
        )._filled()

    def _filled(self) -> "Words":
        non_empty = pc.binary_length(self.vocabulary).to_numpy() > 0
        return self if non_empty.all() else self.only(non_empty)
