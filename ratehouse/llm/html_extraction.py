"""Extract the main text from web pages with a recurrent block labeller.

Each leaf block is encoded as a feature vector: the summed embeddings of the tags and class names on its DOM path,
the mean embedding of its hashed words, and a few structural features. A bidirectional LSTM then labels each block
using the whole page as context. See Leonhardt et al., "Boilerplate Removal using a
Neural Sequence Labeling Model" (2020).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, islice
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length

from ratehouse.llm.arrays import lengths_to_offsets, segment_ids, segment_sums
from ratehouse.llm.descent import Adam
from ratehouse.llm.html_blocks import Block, leaf_blocks
from ratehouse.llm.html_examples import (
    Example,
    labels_from_markup,
    generate_random_layouts,
)
from ratehouse.llm.lstm import BiLstm
from ratehouse.llm.samples import hash_sample
from ratehouse.llm.words import Words, map_texts, sanitize_text

_PATH_SIZE = 16
_WORD_SIZE = 4
_SHAPE_SIZE = 12
_STATE_SIZE = 24
_PAGES_PER_STEP = 32
_LAYOUT_WORDS = 200_000
# Only embed hashes seen in at least this fraction of training batches; rarer ones would cause overfitting.
_MIN_STEP_FRACTION = 0.1


def _structural_features(blocks: Sequence[Block]) -> list[tuple[float, ...]]:
    """Compute each block's length, link density, end punctuation, DOM distance and ancestor text/title features."""
    total_prose = 1 + sum(len(block.text) * (1 - block.link_share) for block in blocks)
    features, prev_depth = [], 0
    for block in blocks:
        element = block.element
        parent = element.parent or element
        levels_up = prev_depth - block.shared_depth
        levels_down = element.depth - block.shared_depth
        features.append(
            (
                min(log1p(len(block.text)), 7.5) / 2 - 2,
                2 * block.link_share,
                block.text[-1] in ".!?。",
                min(levels_up, 5) / 2,
                min(levels_down, 5) / 2,
                levels_up <= 1 and levels_down <= 1,
                min(element.prose / total_prose, 1),
                2 * parent.prose / total_prose,
                2 * (parent.parent or parent).prose / total_prose,
                parent.tag in ("", "html", "body"),
                parent.has_title,
                (parent.parent or parent).has_title,
            )
        )
        prev_depth = element.depth
    return features


class _PageBatch:
    """Concatenated blocks from several pages, encoded as hashed path tokens, hashed words and structural features."""

    def __init__(self, pages: Sequence[Sequence[Block]]):
        blocks = [block for page in pages for block in page]
        paths = [
            f"<{block.element.tag}> {' '.join(block.element.cues)}" for block in blocks
        ]
        self.paths = Words.of(pa.array(paths, pa.string()))
        self.words = Words.of(pa.array([block.text for block in blocks], pa.string()))
        features = [row for page in pages for row in _structural_features(page)]
        self.shapes = np.array(features, np.float32).reshape(-1, _SHAPE_SIZE)
        self.bounds = lengths_to_offsets(list(map(len, pages)))
        self.path_hashes, self.word_hashes = (
            self.paths.digests()[0],
            self.words.digests()[0],
        )


@dataclass(frozen=True)
class _Embedding:
    """Embedding table with one column per sorted hash, plus a final all-zero column for out-of-vocabulary hashes."""

    hashes: np.ndarray
    vectors: np.ndarray

    @classmethod
    def for_common(
        cls, batch_hashes: Sequence[np.ndarray], embedding_dim: int
    ) -> "_Embedding":
        hashes, batch_counts = np.unique_counts(np.concatenate(batch_hashes))
        hashes = hashes[batch_counts >= _MIN_STEP_FRACTION * len(batch_hashes)]
        return cls(hashes, np.zeros((embedding_dim, len(hashes) + 1), np.float32))

    def _columns(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes)
        return np.where(
            np.append(self.hashes, np.uint64(0))[indices] == hashes,
            indices,
            len(self.hashes),
        )

    def summed(self, bags: Words, hashes: np.ndarray) -> np.ndarray:
        return segment_sums(
            self.vectors.take(self._columns(hashes)[bags.ids], axis=1), bags.bounds
        ).T

    def gradient(
        self, bags: Words, hashes: np.ndarray, grad_output: np.ndarray
    ) -> np.ndarray:
        columns = self._columns(hashes)[bags.ids]
        bag_ids = segment_ids(bags.counts)
        gradient = np.stack(
            [
                np.bincount(columns, row[bag_ids], len(self.hashes) + 1)
                for row in grad_output.T
            ]
        )
        gradient[:, -1] = 0
        return gradient


@dataclass(frozen=True)
class BlockLabeller:
    """Classifies blocks as article or boilerplate using path embeddings, word embeddings and a bidirectional LSTM."""

    paths: _Embedding
    words: _Embedding
    network: BiLstm

    @classmethod
    def fit(cls, examples: Sequence[Example], epochs: int) -> "BlockLabeller":
        rng = np.random.default_rng(0)
        batch_indices = np.array_split(
            rng.permutation(len(examples)), -(-len(examples) // _PAGES_PER_STEP)
        )
        batches = [
            _PageBatch([examples[i][0] for i in indices]) for indices in batch_indices
        ]
        labels = [
            np.concatenate([examples[i][1] for i in indices]).astype(np.float32)
            for indices in batch_indices
        ]
        model = cls(
            _Embedding.for_common([batch.path_hashes for batch in batches], _PATH_SIZE),
            _Embedding.for_common([batch.word_hashes for batch in batches], _WORD_SIZE),
            BiLstm.untrained(_PATH_SIZE + _WORD_SIZE + _SHAPE_SIZE, _STATE_SIZE, rng),
        )
        optimiser = Adam(
            [model.paths.vectors, model.words.vectors, *model.network.parameters]
        )
        num_steps = epochs * len(batches)
        for step in range(num_steps):
            batch_idx = step % len(batches)
            optimiser.step(
                model._gradients(batches[batch_idx], labels[batch_idx]),
                0.02 * (1 - step / num_steps),
            )
        return model

    def _inputs(self, batch: _PageBatch) -> np.ndarray:
        word_means = (
            self.words.summed(batch.words, batch.word_hashes)
            / batch.words.counts[:, None]
        )
        return np.hstack(
            [
                self.paths.summed(batch.paths, batch.path_hashes),
                word_means,
                batch.shapes,
            ],
            dtype=np.float32,
        )

    def _gradients(self, batch: _PageBatch, labels: np.ndarray) -> list[np.ndarray]:
        grad_network, grad_inputs = self.network.gradients(
            self._inputs(batch), batch.bounds, labels
        )
        grad_paths, grad_words, _ = np.split(
            grad_inputs, [_PATH_SIZE, _PATH_SIZE + _WORD_SIZE], axis=1
        )
        return [
            self.paths.gradient(batch.paths, batch.path_hashes, grad_paths),
            self.words.gradient(
                batch.words, batch.word_hashes, grad_words / batch.words.counts[:, None]
            ),
            *grad_network,
        ]

    def main_texts(self, html_pages: pa.Array) -> pa.Array:
        """Return the text of each page's predicted article blocks, joined by newlines."""
        blocks = list(map(leaf_blocks, html_pages.to_pylist()))
        batch = _PageBatch(blocks)
        is_main = np.split(
            self.network.logits(self._inputs(batch), batch.bounds) > 0,
            batch.bounds[1:-1],
        )
        main_blocks = map(compress, blocks, is_main)
        return pa.array(
            ["\n".join(block.text for block in page) for page in main_blocks],
            pa.string(),
        )


def fit_on_pages(html_pages: Sequence[str], layouts: int, epochs: int) -> BlockLabeller:
    """Fit a labeller on pages with article markup, plus synthetic layouts built from words across the input pages."""
    pages = list(map(leaf_blocks, html_pages))
    markup_examples = [
        (blocks, labels)
        for blocks in pages
        if any(labels := labels_from_markup(blocks))
    ]
    words = list(
        islice(
            (word for page in pages for block in page for word in block.text.split()),
            _LAYOUT_WORDS,
        )
    )
    return BlockLabeller.fit(
        [*markup_examples, *generate_random_layouts(words, layouts)], epochs
    )


def train_block_labeller(
    pages_df: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 1 << 18,
    layouts: int = 2400,
    epochs: int = 4,
) -> BlockLabeller:
    """Train a labeller on a sample of up to `max_pages` unlabelled pages, skipping any over `max_page_bytes`."""
    sample_df = hash_sample(pages_df.select("page_id"), "page_id", max_pages)
    html_df = pages_df.select("page_id", sanitize_text("html").alias("html")).join(
        broadcast(sample_df), "page_id", "left_semi"
    )
    html_df = (
        html_df.where(octet_length("html") <= max_page_bytes)
        .groupBy("page_id")
        .agg(F.max("html").alias("html"))
    )
    return fit_on_pages(
        html_df.toArrow().sort_by("page_id")["html"].to_pylist(), layouts, epochs
    )


def extract_main_text(pages_df: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add or replace the `text` column with the main text extracted from each row's full `html`.

    Blocks are joined by newlines in document order. Null or empty pages and pages without an article produce an
    empty string. See `leaf_blocks` for how malformed HTML is handled. Rows are neither shuffled nor deduplicated.
    """
    return pages_df.withColumn("text", map_texts(labeller.main_texts, "string", "html"))
