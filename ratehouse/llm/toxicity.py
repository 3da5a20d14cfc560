"""Toxicity classification by multiple-instance learning: labels are per document, scores per sentence.

A logistic model gives each sentence a probability of being toxic, and a document is toxic unless all of its
sentences are clean (noisy-or). Maximising the likelihood of the document labels attributes toxicity to individual
sentences, so a single insult can be detected and located in a text of any length. A sentence's features are its
stems: whole words and their prefixes, which generalise to inflected forms and compounds.

Plain noisy-or classifies any sufficiently long text as toxic, since small probabilities accumulate. The prior odds
are therefore split equally across sentences, so a text with no lexicon match scores the same at any length.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratehouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    segment_ids,
    sigmoid,
    segment_sums,
)
from ratehouse.llm.descent import Adam
from ratehouse.llm.memory import returning_memory
from ratehouse.llm.samples import sample_labelled_texts
from ratehouse.llm.words import WHITE_SPACE, Words, bytes_isin, map_texts, text_chunks

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_PRIOR_WEIGHT, _START_BIAS = 4.0, -5.0
_TOXICITY_RESULT_SCHEMA = (
    "score double, offending array<struct<start: bigint, text: string, score: double>>"
)


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split after line breaks and after whitespace following . ! or ?; return the sentences and per-text offsets."""
    data, text_offsets = flatten_bytes(texts)
    is_boundary = (data[1:] == ord("\n")) | (
        bytes_isin(data[1:], WHITE_SPACE) & bytes_isin(data[:-1], b".!?")
    )
    offsets = np.union1d(np.flatnonzero(is_boundary) + 2, text_offsets)
    sentences = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return sentences, np.searchsorted(offsets, text_offsets)


def _extract_stems(words: Words) -> pa.Array:
    """Return every vocabulary word with a trailing space, followed by their prefixes for each stem length in turn."""
    padded = pc.binary_join_element_wise(words.vocabulary.cast(pa.string()), "", " ")
    return pa.concat_arrays(
        [
            padded,
            *(pc.utf8_slice_codeunits(padded, 0, length) for length in _STEM_LENGTHS),
        ]
    )


def _find_lexicon_matches(
    texts: pa.Array, lexicon: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, lexicon index) matches as two parallel arrays."""
    words = Words.of(texts).plain()
    stem_ids = (
        pc.index_in(_extract_stems(words), lexicon)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(_STEM_LENGTHS) + 1, -1)
        .T
    )
    matched_words = words.only((stem_ids >= 0).any(axis=1))
    stem_ids = stem_ids[matched_words.ids]
    stride = max(len(lexicon), 1)
    encoded_pairs = (segment_ids(matched_words.counts)[:, None] * stride + stem_ids)[
        stem_ids >= 0
    ]
    return np.divmod(np.unique_counts(encoded_pairs).values, stride)


def _baseline_logits(bias: float, sentence_counts: np.ndarray) -> np.ndarray:
    """Return, for each text, the logit of a sentence with no lexicon match."""
    return bias - np.log(np.maximum(sentence_counts, 1))


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model: logit = `bias` + sum of stem weights - log(number of sentences in the text)."""

    lexicon: pa.Array
    weights: np.ndarray
    bias: float

    def judge(self, texts: pa.Array, min_sentence_score: float) -> pa.StructArray:
        sentences, offsets = _split_sentences(texts)
        sentence_ids, stem_ids = _find_lexicon_matches(sentences, self.lexicon)
        baselines = np.repeat(
            _baseline_logits(self.bias, np.diff(offsets)), np.diff(offsets)
        )
        logits = baselines + np.bincount(
            sentence_ids, self.weights[stem_ids], len(sentences)
        )
        scores = -np.expm1(-segment_sums(np.logaddexp(0, logits), offsets))

        char_offsets = lengths_to_offsets(pc.utf8_length(sentences).to_numpy())
        starts = char_offsets[:-1] - np.repeat(
            char_offsets[offsets[:-1]], np.diff(offsets)
        )
        flagged = sigmoid(logits) >= min_sentence_score
        span_texts = pc.ascii_rtrim_whitespace(sentences.filter(flagged)).cast(
            pa.string()
        )
        spans = pa.record_batch(
            {
                "start": starts[flagged],
                "text": span_texts,
                "score": sigmoid(logits[flagged]),
            }
        )
        offending = to_list_array(
            spans.to_struct_array(), lengths_to_offsets(segment_sums(flagged, offsets))
        )
        return pa.StructArray.from_arrays(
            [pa.array(scores), offending], ["score", "offending"]
        )


def _document_frequencies(texts: pa.Array, stems: pa.Array) -> np.ndarray:
    return sum(
        np.bincount(_find_lexicon_matches(texts[chunk], stems)[1], minlength=len(stems))
        for chunk in text_chunks(texts)
    )


def _select_toxic_stems(
    texts: pa.Array, is_toxic: np.ndarray, min_evidence: float
) -> tuple[pa.Array, np.ndarray]:
    """Return the stems significantly overrepresented in toxic texts, and the toxic rate of texts containing each."""
    positives = texts.filter(is_toxic)
    stems = pa.concat_arrays(
        [
            _extract_stems(Words.of(positives[chunk]).plain()).unique()
            for chunk in text_chunks(positives)
        ]
    )
    stems = stems.unique()
    toxic_counts = _document_frequencies(positives, stems)
    stems = stems.filter(toxic_counts > 1)
    toxic_counts = toxic_counts[toxic_counts > 1]
    total_counts = toxic_counts + _document_frequencies(texts.filter(~is_toxic), stems)
    expected_toxic = total_counts * len(positives) / max(len(texts), 1)
    class_counts = (
        (toxic_counts, expected_toxic),
        (total_counts - toxic_counts, total_counts - expected_toxic),
    )
    llr = sum(
        observed * np.log((observed + 1e-9) / (expected + 1e-9))
        for observed, expected in class_counts
    )
    selected = (toxic_counts > expected_toxic) & (llr >= min_evidence)
    return stems.filter(selected), (toxic_counts / (total_counts + 1))[selected]


def fit_noisy_or(
    texts: pa.Array,
    is_toxic: np.ndarray,
    min_evidence: float,
    penalty: float,
    pull: float,
    steps: int,
) -> ToxicityModel:
    """Fit non-negative stem weights by minimising document-level log loss plus two regularisation terms.

    The L1 `penalty` is divided by stem length, so the longer of two equally predictive stems is preferred.
    Whole words are penalised slightly more than prefixes, which allows for suffixes not seen in the sample.

    Insults tend to co-occur, and the loss alone would put all the weight on the most frequent ones. An L2 term of
    strength `pull` shrinks each weight towards a prior that grows with the toxic rate of texts containing the stem.
    """
    lexicon, toxic_rates = _select_toxic_stems(texts, is_toxic, min_evidence)
    sentence_ids = []
    stem_ids = []
    sentence_counts = []
    for chunk in text_chunks(texts):
        sentences, offsets = _split_sentences(texts[chunk])
        chunk_sentence_ids, chunk_stem_ids = _find_lexicon_matches(sentences, lexicon)
        sentence_ids.append(chunk_sentence_ids + sum(sentence_counts))
        stem_ids.append(chunk_stem_ids)
        sentence_counts += np.diff(offsets).tolist()
    # A text's sentences with no lexicon match all have the same logit, so only their count is needed.
    matched_ids, sentence_ids = np.unique(
        np.concatenate(sentence_ids), return_inverse=True
    )
    stem_ids = np.concatenate(stem_ids)
    offsets = np.searchsorted(matched_ids, lengths_to_offsets(sentence_counts))
    unmatched_counts = sentence_counts - np.diff(offsets)
    doc_indices = segment_ids(np.diff(offsets))

    priors = _PRIOR_WEIGHT * toxic_rates**3
    weights = priors.copy()
    bias = np.array([_START_BIAS])
    optimiser = Adam([weights, bias])
    penalties = penalty / np.array(
        [len(stem.strip()) - stem.endswith(" ") / 2 for stem in lexicon.to_pylist()]
    )
    for step in range(steps):
        baselines = _baseline_logits(bias[0], unmatched_counts + np.diff(offsets))
        logits = baselines[doc_indices] + np.bincount(
            sentence_ids, weights[stem_ids], len(matched_ids)
        )
        hazard = segment_sums(
            np.logaddexp(0, logits), offsets
        ) + unmatched_counts * np.logaddexp(0, baselines)
        hazard_grad = np.where(is_toxic, -1 / np.expm1(np.clip(hazard, 1e-9, 50)), 1)
        logit_grad = hazard_grad[doc_indices] * sigmoid(logits)
        weight_grad = (
            np.bincount(stem_ids, logit_grad[sentence_ids], len(weights))
            + penalties
            + pull * (weights - priors)
        )
        bias_grad = logit_grad.sum() + hazard_grad @ (
            unmatched_counts * sigmoid(baselines)
        )
        optimiser.step([weight_grad, bias_grad], 0.3 * (1 - step / steps))
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(
        lexicon.filter(weights > 0), weights[weights > 0], float(bias[0])
    )


@returning_memory()
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_documents: int = 16_000,
    max_bytes: int = 48 << 20,
    min_evidence: float = 6.0,
    penalty: float = 0.6,
    pull: float = 0.5,
    steps: int = 300,
) -> ToxicityModel:
    """Fit a model on a sample of untruncated labelled texts, capped at `max_documents` and `max_bytes`.

    `labels` has `doc_id` and the column named by `label`; see `sample_labelled_texts` for edge cases. A stem needs a
    log-likelihood ratio of at least `min_evidence` to get a weight. Without toxic examples, nothing is flagged.
    """
    texts, targets = sample_labelled_texts(
        docs, labels, label, max_documents, max_bytes
    )
    return fit_noisy_or(texts, targets == 1, min_evidence, penalty, pull, steps)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.3
) -> DataFrame:
    """Return each row's `doc_id`, document-level `score` from 0 to 1, and `offending` sentences.

    Offending sentences score at least `min_sentence_score`. Each has a `start` (zero-based, in code points),
    `text` and `score`. A null or empty text has no sentences and scores 0. Rows are neither shuffled nor
    deduplicated.
    """
    prediction = map_texts(
        partial(model.judge, min_sentence_score=min_sentence_score),
        _TOXICITY_RESULT_SCHEMA,
    )
    return docs.select("doc_id", prediction.alias("judgement")).select(
        "doc_id", "judgement.*"
    )
