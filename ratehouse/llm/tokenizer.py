"""Encode full texts as token ids using a vocabulary file from the `tokenizers` library."""

import os
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ratehouse.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from ratehouse.llm.words import WHITE_SPACE, Words

_REMEMBERED_WORDS = 600_000
_REMEMBERED_LENGTH = 40
_WORDS_PER_CALL = 4096
_WORDS_PER_LINE, _DIVIDER = 256, "^"
# These words tokenize differently in context if a tokenizer is sensitive to text across whitespace boundaries.
_PROBE_WORDS = ("of", "The", "'s", "12", "...", "\u0301e", "\u4e2d")


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ignores_white_space(tokenizer: Tokenizer) -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    expected_ids = [token_id for word in _PROBE_WORDS for token_id in encode(word)]
    return all(
        encode(sep + sep.join(_PROBE_WORDS) + 2 * sep) == expected_ids
        for sep in WHITE_SPACE.decode()
    )


def _encode_to_bytes(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [
        array("I", encoding.ids).tobytes()
        for start in range(0, len(texts), _WORDS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _WORDS_PER_CALL], add_special_tokens=False
        )
    ]


def _unpack_ids(buffers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(buffers), np.uint32),
        np.fromiter(map(len, buffers), np.int64, len(buffers)) // 4,
    )


def _concat_encodings(
    encodings: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ids, sizes = zip(*encodings)
    return np.concatenate(ids), np.concatenate(sizes)


def _gather_ids(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = offsets[indices]
    sizes = offsets[indices + 1] - starts
    return ids[concat_ranges(starts, sizes)], sizes


class _WordEncoder:
    """Per-word encoder that caches the token ids of `spellings[i]` in `ids[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.divider_ids = tokenizer.encode(_DIVIDER, add_special_tokens=False).ids
        self.spellings = pa.array([], pa.large_string())
        self.ids = np.empty(0, np.uint32)
        self.bounds = lengths_to_offsets([])

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        vocabulary = words.vocabulary.cast(pa.large_string())
        # index_in rebuilds its hash table on every call, so use the smaller input as the build side.
        matches = (
            pc.index_in(self.spellings, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.flatnonzero(matches >= 0)
        hit_indices = matches[cache_indices]
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_words = vocabulary.take(miss_indices)
        new_ids, new_sizes = self._encode_new(
            new_words.to_numpy(zero_copy_only=False).tolist()
        )
        ids, sizes = _concat_encodings(
            [_gather_ids(self.ids, self.bounds, cache_indices), (new_ids, new_sizes)]
        )
        self._remember(new_words, new_ids, new_sizes)
        encoding_indices = np.empty(len(vocabulary), np.int64)
        encoding_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(vocabulary)
        )
        ids, lengths = _gather_ids(
            ids, lengths_to_offsets(sizes), encoding_indices[words.ids]
        )
        return ids, segment_sums(lengths, words.bounds)

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            words[start : start + _WORDS_PER_LINE]
            for start in range(0, len(words), _WORDS_PER_LINE)
        )
        return _concat_encodings([_unpack_ids([]), *map(self._encode_line, batches)])

    def _encode_line(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one string, with a delimiter after each, to amortize the tokenizer's per-text overhead.

        Falls back to encoding each word separately if the delimiter id does not mark word boundaries unambiguously.
        """
        if len(self.divider_ids) == 1:
            ids, _ = _unpack_ids(
                _encode_to_bytes(self.tokenizer, [f" {_DIVIDER} ".join([*words, ""])])
            )
            ends = np.flatnonzero(ids == self.divider_ids[0])
            if len(ends) == len(words):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return _unpack_ids(_encode_to_bytes(self.tokenizer, words))

    def _remember(self, words: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        if len(self.spellings) < _REMEMBERED_WORDS:
            cacheable_indices = np.flatnonzero(
                pc.utf8_length(words).to_numpy() <= _REMEMBERED_LENGTH
            )
            ids, sizes = _gather_ids(ids, lengths_to_offsets(sizes), cacheable_indices)
            self.spellings, self.ids, self.bounds = (
                pa.concat_arrays([self.spellings, words.take(cacheable_indices)]),
                np.concatenate([self.ids, ids]),
                np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)]),
            )


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as token ids on the executors, appending `end_id` to each text.

    If the tokenizer ignores whitespace, each Python worker encodes distinct words once and stores them in a bounded
    cache. This produces the same ids several times faster. Other tokenizers encode each text in full.
    """

    shared: Broadcast
    end_id: int
    id_count: int
    by_word: bool
    special_as_text: bool

    @classmethod
    def from_file(
        cls,
        spark: SparkSession,
        path: str,
        end_token: int | str,
        special_as_text: bool = False,
    ) -> "Encoder":
        """Load a vocabulary file on the driver and broadcast it. `end_token` is a token id or a token string.

        With `special_as_text`, special token strings in the input are encoded as ordinary text.
        """
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(tokenizer_json)
        end_id = (
            tokenizer.token_to_id(end_token)
            if isinstance(end_token, str)
            else end_token
        )
        if end_id is None:
            raise ValueError(f"{path} has no token {end_token}.")
        broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})
        id_count = max(tokenizer.get_vocab_size(), end_id + 1)
        return cls(
            broadcast_state,
            end_id,
            id_count,
            _ignores_white_space(tokenizer),
            special_as_text,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        tokenizer, word_encoder = self._of_this_worker()
        if self.by_word:
            ids, counts = word_encoder.encode(Words.of(texts))
        else:
            ids, counts = _unpack_ids(_encode_to_bytes(tokenizer, texts.to_pylist()))
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1

    def _of_this_worker(self) -> tuple[Tokenizer, _WordEncoder]:
        # Workers reuse their copy of a broadcast value across tasks, so it also serves as a per-worker cache.
        state = self.shared.value
        if "tokenizer" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = _load_tokenizer(state["definition"])
            tokenizer.encode_special_tokens = self.special_as_text
            state.update(tokenizer=tokenizer, word_encoder=_WordEncoder(tokenizer))
        return state["tokenizer"], state["word_encoder"]
