"""Toxic span tagging and document scoring with a conditional random field (CRF).

Labels are document-level, so token labels are derived first by weak supervision: a token is
positive if it is in a toxic document and contains a *marker*, a word or affix that is rare in clean
documents. The CRF is fitted to these token labels. Its marginals give the toxic span offsets, and
their sums, calibrated to a probability on the document labels, give the score.
"""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from barwright.llm import batches
from barwright.llm.crf import ChainCrf, Sequences, fit_crf
from barwright.llm.labelled import Sample, SampleLimits, labelled_sample
from barwright.llm.network import sigmoid

_BATCH_BYTES = 2**20
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_WORD_BYTE = batches.build_byte_mask(_ALPHANUMERIC + bytes(range(0x80, 0x100)))
_PREDICTION_SCHEMA = (
    "score double, spans array<struct<start: bigint, end: bigint, probability: double>>"
)
# Byte lengths of the word prefixes and suffixes used as features.
_PREFIXES, _SUFFIXES = range(3, 11), range(4, 6)
# Marginals up to this threshold are ignored as noise, which would otherwise accumulate in long texts.
_BACKGROUND = 0.1

# Marker thresholds: the minimum toxic-to-clean frequency ratio, the minimum number of toxic texts,
# and the log-likelihood ratio required either overall or in the texts that no other marker covers.
_ENRICHMENT = 10
_LEAST_TEXTS = 3
_DECISIVE = 18.0
_GOOD = 11.0


class ToxicityModel(NamedTuple):
    """A CRF tagger and the logistic weights that map a text's summed marginals to its score."""

    tagger: ChainCrf
    scale: np.ndarray


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit the tagger on a sample of the labelled documents, capped by ``limits``.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic). If the sample yields no markers, e.g. with
    no labels or a single class, the model predicts every text as non-toxic.
    """
    sample = labelled_sample(documents, labels, limits)
    texts = tokenize(sample.texts)
    token_labels = label_tokens(texts, sample.labels == 1)
    tagger = fit_crf(texts, token_labels, sample.weights)
    if not token_labels.any():
        return ToxicityModel(tagger, np.array([-np.inf, 0, 0]))
    return ToxicityModel(
        tagger,
        _fit_score_weights(
            _aggregate_marginals(texts, tagger.marginals(texts)), sample
        ),
    )


def predict_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return a struct of ``score`` and ``spans``, computed independently for each text.

    The score is the probability that the text is toxic, or 0 if it is null or has no tokens.
    Spans are runs of tokens with a marginal of at least 0.5. Each has zero-based ``start`` and
    ``end`` code point offsets, and its maximum marginal as ``probability``.
    """

    @arrow_udf(_PREDICTION_SCHEMA)
    def tag(texts: pa.Array) -> pa.Array:
        slices = batches.iter_batch_slices(texts, _BATCH_BYTES)
        return pa.concat_arrays(
            [_tag_texts(texts[batch_slice], model) for batch_slice in slices]
        )

    return tag(make_valid_utf8(text))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``spans`` for each full text; see :func:`predict_toxicity`.

    Duplicate rows and null ids are scored like any other row. Other columns are ignored, and empty
    input gives empty output.
    """
    tagged = documents.select(
        "doc_id", predict_toxicity(col("text"), model).alias("toxicity")
    )
    return tagged.select("doc_id", "toxicity.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold`` unchanged, including null and empty texts."""
    return documents.where(predict_toxicity(col("text"), model)["score"] < threshold)


def tokenize(texts: pa.Array) -> Sequences:
    """Split ``texts`` into alphanumeric tokens and extract their features."""
    chunks = [pa.array([], pa.string())]
    chunks += [
        texts[batch_slice]
        for batch_slice in batches.iter_batch_slices(texts, _BATCH_BYTES)
    ]
    words, sizes = zip(
        *(
            (words, np.diff(spans.bounds))
            for words, spans, _ in map(_split_words, chunks)
        )
    )
    return _with_features(
        pa.chunked_array(words), batches.sizes_to_offsets(np.concatenate(sizes))
    )


def _split_words(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, batches.WordSpans, np.ndarray]:
    """Return the dictionary-encoded words, their byte ranges, and the byte offsets of the texts."""
    data, offsets = batches.text_bytes(texts)
    is_word_byte = _WORD_BYTE[data]
    # Also treat Latin-1 symbols, and the punctuation and symbols in U+2000-U+2FFF, as delimiters.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[
            np.add.outer(np.flatnonzero(data == lead_byte), np.arange(length))
        ] = False
    ranges = batches.runs(data, offsets, is_word_byte)
    boundaries = np.append(np.stack([ranges.starts, ranges.ends], axis=1), len(data))
    words = batches.strings_from_offsets(data, boundaries).take(
        np.arange(0, len(boundaries) - 1, 2)
    )
    return words.dictionary_encode(), ranges, offsets


def _with_features(word_chunks: pa.ChunkedArray, bounds: np.ndarray) -> Sequences:
    """Hash each word and its affixes into features, using 0 where the word is too short."""
    words = word_chunks.combine_chunks()
    data, offsets = batches.text_bytes(pc.utf8_lower(words.dictionary))
    starts, ends = offsets[:-1], offsets[1:]
    ranges = [(starts, ends)]
    ranges += [(starts, starts + n) for n in _PREFIXES] + [
        (ends - n, ends) for n in _SUFFIXES
    ]
    features = np.zeros((len(starts), len(ranges)), np.uint64)
    for kind, (start, end) in enumerate(ranges):
        in_bounds = (start >= starts) & (end <= ends)
        features[in_bounds, kind] = (
            batches.hash_ranges(data, start[in_bounds], end[in_bounds]) + kind
        )
    return Sequences(words.indices.to_numpy(), features, bounds)


def label_tokens(texts: Sequences, is_toxic: np.ndarray) -> np.ndarray:
    """Derive a boolean mask of toxic tokens from document-level labels."""
    text_ids, word_ids = _distinct_words(texts)
    toxic = is_toxic[text_ids]
    if toxic.all() or not toxic.any():
        return np.zeros(len(texts.words), bool)
    features = _index_features(
        texts, np.bincount(word_ids[toxic], minlength=len(texts.features))
    )

    def count_features(mask: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(word_ids[mask], minlength=len(features))
        size = features.max() + 1
        return sum(
            np.bincount(ids, word_counts * (ids > 0), size) for ids in features.T
        )

    def has_marker(markers: np.ndarray) -> np.ndarray:
        return np.isin(features, markers).any(axis=1)

    clean_counts = count_features(~toxic)
    n_clean = np.count_nonzero(~toxic)
    overall_llr = _log_likelihood_ratio(
        count_features(toxic), toxic.sum(), clean_counts, n_clean
    )
    flagged = has_marker(np.flatnonzero(overall_llr >= _DECISIVE))
    untried = overall_llr > 0
    while (
        uncovered := toxic & (np.bincount(text_ids, flagged[word_ids]) == 0)[text_ids]
    ).any():
        llr = untried * _log_likelihood_ratio(
            count_features(uncovered), uncovered.sum(), clean_counts, n_clean
        )
        candidates = np.flatnonzero(llr >= _GOOD)
        for marker in candidates[np.argsort(-llr[candidates], kind="stable")]:
            untried[marker], matches = False, has_marker(marker)
            if len(np.unique(text_ids[uncovered & matches[word_ids]])) >= _LEAST_TEXTS:
                flagged |= matches
                break
        else:
            break
    return flagged[texts.words] & np.repeat(is_toxic, np.diff(texts.bounds))


def _index_features(texts: Sequences, toxic_counts: np.ndarray) -> np.ndarray:
    """Map each word's features to one-based ids, or to 0 if they occur in too few toxic texts."""
    feature_ids = np.zeros(texts.features.shape, np.int32)
    for kind, hashes in enumerate(texts.features.T):
        codes, distinct = pd.factorize(hashes)
        is_frequent = (np.bincount(codes, toxic_counts) >= _LEAST_TEXTS) & (
            distinct != 0
        )
        feature_ids[:, kind] = (
            is_frequent * (feature_ids.max() + np.cumsum(is_frequent))
        )[codes]
    return feature_ids


def _log_likelihood_ratio(
    toxic: np.ndarray, n_toxic: int, clean: np.ndarray, n_clean: int
) -> np.ndarray:
    """Return each feature's log-likelihood ratio against equal class rates, or 0 if not enriched."""
    enriched = (toxic >= _LEAST_TEXTS) & (
        toxic / n_toxic >= _ENRICHMENT * clean / n_clean
    )
    toxic = toxic[enriched]
    clean = clean[enriched]
    llr = np.zeros(len(enriched))
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    for observed, expected in (
        (toxic, pooled_rate * n_toxic),
        (clean, pooled_rate * n_clean),
    ):
        llr[enriched] += observed * np.log(np.maximum(observed, 1) / expected)
    return llr


def _distinct_words(
    texts: Sequences, sketch_size: int = 16
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text id, word id) pairs as two parallel arrays.

    Near-duplicates of earlier texts are skipped, as they would make all their words look significant.
    """
    seen, pairs = set(), [np.zeros((2, 0), np.int32)]
    for text_id, (start, end) in enumerate(zip(texts.bounds, texts.bounds[1:])):
        hashes = texts.features[texts.words[start:end], 0]
        trigrams = batches.combine_hashes(
            batches.combine_hashes(hashes[:-2], hashes[1:-1]), hashes[2:]
        )
        sketch = set(np.sort(trigrams)[:sketch_size].tolist())
        if len(sketch & seen) <= 0.75 * len(sketch):
            word_ids = pd.unique(texts.words[start:end])
            pairs.append(np.stack([np.full_like(word_ids, text_id), word_ids]))
        seen |= sketch
    return tuple(np.hstack(pairs))


def _aggregate_marginals(texts: Sequences, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept and log soft counts of possibly and near-certainly toxic words.

    Each distinct word counts once, at its maximum marginal. The sums are not normalized by length,
    so clean text cannot dilute a toxic passage.
    """
    n_texts = len(texts.bounds) - 1
    candidates = np.flatnonzero(marginals > _BACKGROUND)
    text_ids = np.searchsorted(texts.bounds, candidates, "right") - 1
    pairs, pair_ids = np.unique(
        text_ids << 32 | texts.words[candidates], return_inverse=True
    )
    max_marginals = np.zeros(len(pairs))
    np.maximum.at(max_marginals, pair_ids, marginals[candidates])
    sums = [np.bincount(pairs >> 32, max_marginals**power, n_texts) for power in (1, 8)]
    return np.column_stack([np.ones(n_texts), *np.log1p(sums)])


def _fit_score_weights(
    features: np.ndarray, sample: Sample, l2: float = 0.1
) -> np.ndarray:
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        p = sigmoid(features @ coefficients)
        hessian = features.T * (sample.weights * p * (1 - p)) @ features + l2 * np.eye(
            len(coefficients)
        )
        gradient = (
            features.T @ (sample.weights * (sample.labels - p)) - l2 * coefficients
        )
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients


def _tag_texts(texts: pa.Array, model: ToxicityModel) -> pa.StructArray:
    words, ranges, offsets = _split_words(texts)
    sequences = _with_features(pa.chunked_array([words]), ranges.bounds)
    marginals = model.tagger.marginals(sequences)
    text_ids = batches.segment_ids(sequences.bounds)
    logits = (_aggregate_marginals(sequences, marginals) * model.scale).sum(axis=1)
    # Round off floating-point noise that depends on a text's position in its batch.
    score = sigmoid(logits).round(10) * (np.diff(sequences.bounds) > 0)

    # Reuse the tokenizer's run detection to group consecutive toxic tokens into spans.
    _, span_starts, span_ends, bounds = batches.runs(
        marginals, sequences.bounds, marginals >= 0.5
    )
    continuations = np.flatnonzero(ranges.data & 0xC0 == 0x80)

    def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuations, byte_offsets)

    text_starts = to_code_points(offsets[text_ids[span_starts]])
    spans = {
        "start": to_code_points(ranges.starts[span_starts]) - text_starts,
        "end": to_code_points(ranges.ends[span_ends - 1]) - text_starts,
        "probability": np.maximum.reduceat(marginals, span_starts),
    }
    span_lists = pa.ListArray.from_arrays(
        bounds, pa.record_batch(spans).to_struct_array()
    )
    return pa.record_batch({"score": score, "spans": span_lists}).to_struct_array()
