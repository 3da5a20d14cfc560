"""A text quality classifier based on supervised subword embeddings.

A word embedding is the mean of the learned embeddings of the hashed word and its hashed character n-grams. A
document embedding is the mean of its word embeddings and is fed to a softmax layer. Both layers are trained jointly
with stochastic gradient descent. See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).

Mean pooling captures neither length nor repetition, so two special tokens are added: an end token for each text,
and a repeat token for each word that equals the previous word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratehouse.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    rolling_hashes,
    segment_sums,
)
from ratehouse.llm.memory import returning_memory
from ratehouse.llm.samples import sample_labelled_texts
from ratehouse.llm.words import Words, map_texts, text_chunks

_NGRAM_SIZES = (2, 3, 4)
_NUM_BUCKETS = 1 << 18
_END, _REPEAT = _NUM_BUCKETS, _NUM_BUCKETS + 1


def _subword_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each vocabulary word and its character n-grams, with per-word offsets."""
    delimited_words = "".join(
        f"<{word}>" for word in words.vocabulary.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(delimited_words.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words.vocabulary).to_numpy() + 2
    ngram_counts = [np.maximum(lengths - size + 1, 0) for size in _NGRAM_SIZES]
    offsets = lengths_to_offsets(1 + sum(ngram_counts))
    hashes = np.empty(offsets[-1], np.uint64)
    hashes[offsets[:-1]] = words.digests()[0]
    write_offsets = offsets[:-1] + 1
    for size, counts in zip(_NGRAM_SIZES, ngram_counts):
        hashes[concat_ranges(write_offsets, counts)] = rolling_hashes(
            code_points, concat_ranges(lengths_to_offsets(lengths)[:-1], counts), size
        )
        write_offsets += counts
    return (hashes % _NUM_BUCKETS).astype(np.int32), offsets


def _count_consecutive_repeats(words: Words) -> np.ndarray:
    """Count the words in each text that equal the previous word."""
    starts, counts = words.windows(2)
    return segment_sums(
        words.ids[starts] == words.ids[starts + 1], lengths_to_offsets(counts)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def bags_of_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the embedding indices and their normalized pooling weights for each text."""
    for chunk in text_chunks(texts):
        words = Words.of(texts[chunk])
        buckets, offsets = _subword_buckets(words)
        sizes = np.diff(offsets)
        for start, end, repeats in zip(
            words.bounds, words.bounds[1:], _count_consecutive_repeats(words)
        ):
            ids, counts = np.unique(words.ids[start:end], return_counts=True)
            indices, inverse = np.unique(
                buckets[concat_ranges(offsets[ids], sizes[ids])], return_inverse=True
            )
            weights = np.append(
                np.bincount(inverse, (counts / sizes[ids])[segment_ids(sizes[ids])]),
                [1, repeats],
            )
            yield np.append(indices, np.int32([_END, _REPEAT])), (
                weights / weights.sum()
            ).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Classifier weights: a fixed-size embedding table and a softmax output layer."""

    embeddings: np.ndarray
    output: np.ndarray

    def scorer(self):
        """Return a function that predicts the probability of label 1 for each text."""
        # Pooling and the output projection are both linear, so tasks only need two precomputed logits per embedding.
        embedding_logits = (self.embeddings @ self.output).T.copy()

        def score(texts: pa.Array) -> pa.Array:
            words = Words.of(texts)
            buckets, offsets = _subword_buckets(words)
            word_logits = segment_sums(
                embedding_logits.take(buckets, axis=1), offsets
            ) / np.diff(offsets)
            repeats = _count_consecutive_repeats(words)
            special_logits = (
                embedding_logits[:, [_END]] + embedding_logits[:, [_REPEAT]] * repeats
            )
            logit_sums = (
                segment_sums(word_logits.take(words.ids, axis=1), words.bounds)
                + special_logits
            )
            return pa.array(_softmax(logit_sums / (words.counts + repeats + 1))[1])

        return score


@returning_memory()
def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 5000,
    max_bytes: int = 16 << 20,
    dimensions: int = 16,
    steps: int = 20_000,
    learning_rate: float = 0.2,
) -> QualityModel:
    """Train a model on a sample of untruncated labelled texts, capped at `max_documents` and `max_bytes` in total.

    `labels` must contain `doc_id` and the column named by `label`; see `sample_labelled_texts` for how invalid and
    duplicate rows are handled. Each SGD step uses one document, and the learning rate decays linearly to zero over
    `steps`. If there are no labelled documents, every text scores 0.5.
    """
    texts, targets = sample_labelled_texts(
        docs, labels, label, max_documents, max_bytes
    )
    bags = list(bags_of_subwords(texts))
    rng = np.random.default_rng(0)
    embeddings = np.zeros((_REPEAT + 1, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    for step, example_idx in enumerate(
        rng.permutation(steps) % len(bags) if bags else ()
    ):
        indices, weights = bags[example_idx]
        vectors = embeddings.take(indices, axis=0)
        doc_embedding = weights @ vectors
        error = _softmax(doc_embedding @ output)
        error[targets[example_idx]] -= 1
        error *= learning_rate * (1 - step / steps)
        # Divide by the squared norm so the document embedding gets the same step size for long and short texts.
        embeddings[indices] = vectors - np.outer(
            weights / (weights @ weights), output @ error
        )
        output -= np.outer(doc_embedding, error) / (1 + doc_embedding @ doc_embedding)
    return QualityModel(embeddings, output)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace a `score` column with the quality of each row's full text, from 0 to 1.

    Null and empty texts are scored on the end token alone. Rows are not shuffled or deduplicated.
    """
    return docs.withColumn("score", map_texts(model.scorer(), "double"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.3
) -> DataFrame:
    """Filter to rows whose text scores at least `min_score`, preserving all columns."""
    return docs.where(map_texts(model.scorer(), "double") >= min_score)
