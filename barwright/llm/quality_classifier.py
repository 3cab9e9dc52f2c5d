"""A quality classifier based on random-indexing word vectors.

Every word has a sparse random *index vector*. Its *word vector* is the sum of the index vectors of
its neighbours throughout the corpus (Kanerva et al., 2000; Sahlgren, 2005), so words that occur in
similar contexts, such as menus or prose, get similar vectors. A document's word vectors are
mean-pooled, and a small neural network maps the result to a calibrated probability.

Words keep their case and punctuation. Out-of-vocabulary words share one vector per word shape.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from barwright.llm.batches import segment_ids, iter_batch_slices, mix64, split_words
from barwright.llm.labelled import SampleLimits, labelled_sample
from barwright.llm.network import Network, fit_network
from barwright.models.passes import sum_over_batches

_PORTION_BYTES, _PORTION_ROWS = 2**20, 512
_SHAPE_BUCKETS = 1024
_INDEX_ENTRIES = 4
_PRIOR_WORDS = 16

# Word shapes use one class each for digits, uppercase, lowercase and non-ASCII bytes.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
for _first, _last in ((b"0", b"9"), (b"A", b"Z"), (b"a", b"z"), (b"\x80", b"\xff")):
    _BYTE_CLASSES[ord(_first) : ord(_last) + 1] = ord(_first)


class WordVectors(NamedTuple):
    """An embedding table with one row per ``vocabulary`` word hash, then one per shape bucket."""

    vocabulary: np.ndarray
    vectors: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, plus three features that mean pooling loses.

        These are the fraction of words that repeat the previous word, the fraction that repeat any
        earlier word, and the log word count. Averages are shrunk towards zero for short texts,
        since a few words give a noisy estimate.
        """
        pooled = np.zeros((len(texts), self.vectors.shape[1] + 3))
        for chunk in iter_batch_slices(texts, _PORTION_BYTES, _PORTION_ROWS):
            pooled[chunk] = self._pool(
                _look_up_words(self.vocabulary, texts[chunk]), len(texts[chunk])
            )
        return pooled

    def _pool(self, words: pd.DataFrame, n_texts: int) -> np.ndarray:
        text_ids, hashes, word_ids = (
            words[name].to_numpy() for name in ("text", "hash", "row")
        )
        n_vectors = len(self.vectors)
        counts = np.bincount(
            text_ids * n_vectors + word_ids, minlength=n_texts * n_vectors
        ).reshape(-1, n_vectors)
        is_repeat = words.duplicated(["text", "hash"]).to_numpy()
        is_adjacent_repeat = is_repeat & (np.roll(hashes, 1) == hashes)
        repeats = [
            np.bincount(text_ids, mask, n_texts)
            for mask in (is_adjacent_repeat, is_repeat)
        ]
        sums = np.column_stack([counts.astype(float) @ self.vectors, *repeats])
        lengths = np.bincount(text_ids, minlength=n_texts)[:, None]
        return np.hstack([sums / (lengths + _PRIOR_WORDS), np.log1p(lengths)])


class QualityModel(NamedTuple):
    """Word vectors and the network that classifies their pooled features."""

    words: WordVectors
    network: Network


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    vocabulary_size: int = 4096,
    dimensions: int = 96,
    seed: int = 0,
) -> QualityModel:
    """Build word vectors from all documents and fit the network on a sample capped by ``limits``.

    ``labels`` has the columns ``doc_id`` and ``label`` (1 for high quality). The vocabulary holds
    the words with the highest document frequency in the sample. With no labels every text scores
    0.5; with a single class every score is close to that class's label.
    """
    sample = labelled_sample(documents, labels, limits)
    vectors = build_word_vectors(
        documents, _build_vocabulary(sample.texts, vocabulary_size), dimensions, seed
    )
    features = vectors.pool(sample.texts)
    network = fit_network(
        features, sample.labels, sample.weights, input_noise=0.5, seed=seed
    )
    return QualityModel(vectors, network)


def build_word_vectors(
    documents: DataFrame, vocabulary: np.ndarray, dimensions: int, seed: int = 0
) -> WordVectors:
    """Sum the index vectors of each word's left and right neighbours over all documents.

    The sums are integers, so they do not depend on the partitioning. They are normalised to unit
    length and centred on the frequency-weighted corpus mean. Unseen words get the zero vector.
    """
    rng = np.random.default_rng(seed)
    n_vectors = len(vocabulary) + _SHAPE_BUCKETS
    positions = rng.integers(dimensions, size=(n_vectors, _INDEX_ENTRIES))
    signs = rng.choice([-1.0, 1.0], size=(n_vectors, _INDEX_ENTRIES))
    # Rotate the index vectors of left neighbours to distinguish left from right context.
    rotated = (positions + 1) % dimensions

    def sum_context_vectors(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(n_vectors * dimensions)
        counts = np.zeros(n_vectors)
        for chunk in iter_batch_slices(batch["text"], _PORTION_BYTES):
            words = _look_up_words(vocabulary, batch["text"][chunk])
            word_ids = words["row"].to_numpy()
            same_text = np.diff(words["text"]) == 0
            left = word_ids[:-1][same_text]
            right = word_ids[1:][same_text]
            for word, neighbour, offsets in (
                (left, right, positions),
                (right, left, rotated),
            ):
                indices = word[:, None] * dimensions + offsets.take(neighbour, axis=0)
                sums += np.bincount(
                    indices.ravel(), signs.take(neighbour, axis=0).ravel(), len(sums)
                )
            counts += np.bincount(word_ids, minlength=n_vectors)
        return np.column_stack([sums.reshape(n_vectors, dimensions), counts])

    totals = sum_over_batches(documents.select("text"), sum_context_vectors)
    if totals is None:
        return WordVectors(vocabulary, np.zeros((n_vectors, dimensions)))
    sums, counts = totals[:, :-1], totals[:, -1]
    unit_vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    centred = unit_vectors - counts @ unit_vectors / max(counts.sum(), 1)
    return WordVectors(vocabulary, centred * (counts > 0)[:, None])


def predict_quality(text: Column, model: QualityModel) -> Column:
    """Return the probability that a text is high quality.

    Null texts and texts with no words are scored as the zero vector.
    """

    @arrow_udf("double")
    def quality_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.network.probabilities(model.words.pool(texts)))

    # Round off floating-point noise, which depends on the other rows in the matrix product.
    return F.round(quality_udf(text), 10)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and the ``score`` of each row's full text; see :func:`predict_quality`.

    Duplicate rows and rows with null ids are scored like any other. Extra columns are ignored, and
    empty input gives an empty result.
    """
    return documents.select(
        "doc_id", predict_quality(col("text"), model).alias("score")
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return documents.where(predict_quality(col("text"), model) >= threshold)


def _build_vocabulary(texts: pa.Array, max_size: int) -> np.ndarray:
    hash_chunks = [np.zeros(0, np.uint64)]
    for chunk in iter_batch_slices(texts, _PORTION_BYTES):
        words = split_words(texts[chunk])
        occurrences = pd.DataFrame(
            {"text": segment_ids(words.bounds), "word": words.hashes()}
        )
        hash_chunks.append(occurrences.drop_duplicates()["word"].to_numpy())
    hashes, counts = np.unique(np.concatenate(hash_chunks), return_counts=True)
    return hashes[
        np.argsort(-counts, kind="stable")[
            : min(max_size, np.count_nonzero(counts >= 5))
        ]
    ]


def _look_up_words(vocabulary: np.ndarray, texts: pa.Array) -> pd.DataFrame:
    """Return the ``text`` index, ``hash`` and embedding ``row`` of each word, in order."""
    words = split_words(texts)
    hashes = words.hashes()
    word_ids = pd.Index(vocabulary).get_indexer(hashes)
    starts = words.starts[word_ids < 0]
    ends = words.ends[word_ids < 0]
    length_bin = np.minimum((ends - starts) // 3, 7).astype(np.uint64)
    shape = (
        _BYTE_CLASSES[words.data[starts]] << 16
        | _BYTE_CLASSES[words.data[ends - 1]] << 8
        | length_bin
    )
    word_ids[word_ids < 0] = len(vocabulary) + mix64(shape) % _SHAPE_BUCKETS
    return pd.DataFrame(
        {"text": segment_ids(words.bounds), "hash": hashes, "row": word_ids}
    )
