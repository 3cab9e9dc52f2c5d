"""Text scoring with a smoothed n-gram model, implemented as a weighted backoff automaton.

Each training n-gram shorter than the model order is a *state*. An *arc* consumes a word observed
after that n-gram. A *failure arc* drops the oldest word and applies the backoff weight, the
probability mass reserved for unseen words. A text is scanned once from left to right, and its score
is the sum of the weights along the path (Allauzen, Mohri and Roark, 2003).

The full automaton is too large for a single machine. Counts are sharded, and each block of
documents builds only the part reachable from its own texts. The model is not pruned.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from barwright.llm.batches import combine_hashes, segment_ids
from barwright.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Lookup,
    count_in_corpus,
    map_blocks,
    store_blocks,
)

# Hashes of the beginning-of-sequence (BOS) and end-of-sequence (EOS) tokens.
_BOUNDARY_HASHES = np.array([0x5BD1E9955BD1E995, 0x27D4EB2F165667C5], np.uint64)
_ROOT = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet smoothing: P(w | h) = (c(hw) + a P(w | shorter h)) / (c(h) + a).

    The prior a is ``strength * c(h) ** growth``, since frequent contexts have more distinct
    continuations. Unigrams, including a single unknown token, get a pseudocount of ``added``.
    """

    strength: float = 10.0
    growth: float = 0.75
    added: float = 0.5

    def prior(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the pseudocount given to the lower-order distribution."""
        return self.strength * np.maximum(context_counts, 1) ** self.growth


class Ngrams(NamedTuple):
    """A block's distinct n-grams of a single order.

    ``context`` and ``shorter`` index the (n-1)-grams formed by dropping the last and the first
    word, respectively. ``at`` is the index of the n-gram ending at each token, or -1 if none.
    """

    keys: np.ndarray
    word: np.ndarray
    context: np.ndarray
    shorter: np.ndarray
    at: np.ndarray


class Automaton(NamedTuple):
    """Arcs keyed by ``state << 32 | word``, plus one failure arc per state. Weights are log10."""

    arcs: pd.Index
    arc_target: np.ndarray
    arc_weight: np.ndarray
    failure_target: np.ndarray
    failure_weight: np.ndarray

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word. Backoff ends as the root has an arc for every word."""
        states, weights = states.copy(), np.zeros(len(states))
        arc_idx = self.arcs.get_indexer(states << 32 | words)
        while len(unmatched := np.flatnonzero(arc_idx < 0)):
            weights[unmatched] += self.failure_weight[states[unmatched]]
            states[unmatched] = self.failure_target[states[unmatched]]
            arc_idx[unmatched] = self.arcs.get_indexer(
                states[unmatched] << 32 | words[unmatched]
            )
        return self.arc_target[arc_idx], weights + self.arc_weight[arc_idx]

    def traverse(self, tokens: np.ndarray, context_size: int) -> np.ndarray:
        """Return the weight of each token along the path that consumes ``tokens``.

        Traversal is vectorized over fixed-size lanes. A state depends only on the last
        ``context_size`` tokens, so each lane starts that much earlier to reach the correct state.
        """
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states, weights = np.full(len(starts), _ROOT), []
        for offset in range(-context_size, _LANE_TOKENS):
            states, weight = self.step(
                states, tokens.take(starts + offset, mode="clip")
            )
            weights.append(weight)
        return np.stack(weights[context_size:], axis=1).ravel()[: len(tokens)]


def score_texts(
    documents: DataFrame,
    is_train: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where ``is_train`` is true, then score all documents.

    Text is split on ASCII whitespace, with A to Z lowercased and an EOS token appended.
    N-grams are identified by 64-bit hashes. Columns:

    - ``doc_id``, ``trains`` (``is_train``, with null as false) and ``n_tokens``;
    - ``n_known``: the number of the document's tokens that were seen in training;
    - ``train_tokens``: the total number of training tokens;
    - ``unigram_score`` and ``score``: the log10 probability under the unigram and full models;
    - ``perplexity``.

    A null or empty text contains only EOS. Duplicate rows each count in training and are scored.
    With no training rows, every token is unknown and every score is 0.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    ``block_bytes`` limits the text a task holds at a time and does not affect the result.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    fields = col("doc_id").cast("bigint").alias("id"), is_train.eqNullSafe(True).alias(
        "trains"
    )
    blocks = store_blocks(
        documents.select(struct(*fields).alias("row"), "text"), block_bytes
    )
    counts = [
        count_in_corpus(blocks, partial(_count_ngrams, length=n + 1))
        for n in range(order)
    ]
    n_distinct, n_total = (
        counts[0].answers.agg(F.sum("distinct"), F.sum("total")).first()
    )

    def score_block(block: Block, lookups: list[Lookup]) -> pa.Table:
        tokens, offsets, levels = _extract_ngrams(block, order)
        freqs = [lookup(level.keys) for lookup, level in zip(lookups, levels)]
        # BOS is used as context but is never predicted.
        n_bos = freqs[0][tokens[0]]
        n_tokens = n_total - n_bos
        n_types = n_distinct - (n_bos > 0)
        unigram_probs = (freqs[0] + smoothing.added) / (
            n_tokens + smoothing.added * (n_types + 1)
        )
        weights = _build_automaton(levels, freqs, unigram_probs, smoothing).traverse(
            tokens, order - 1
        )

        def sum_per_document(values: np.ndarray) -> np.ndarray:
            values[offsets[:-1]] = 0
            return np.add.reduceat(values, offsets[:-1])

        return pa.table(
            {
                "doc_id": block.rows.field("id"),
                "trains": block.rows.field("trains"),
                "n_tokens": np.diff(offsets) - 1,
                "n_known": sum_per_document(np.sign(freqs[0])[tokens]),
                "train_tokens": np.full(len(block.rows), n_tokens),
                "unigram_score": sum_per_document(np.log10(unigram_probs)[tokens]),
                "score": sum_per_document(weights),
            }
        )

    schema = """doc_id bigint, trains boolean, n_tokens bigint, n_known bigint,
        train_tokens bigint, unigram_score double, score double"""
    scored = map_blocks(blocks, counts, score_block, schema)
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _extract_ngrams(
    block: Block, order: int
) -> tuple[np.ndarray, np.ndarray, list[Ngrams]]:
    """Return the block's tokens with BOS and EOS added, document offsets, and n-grams by order."""
    keys = np.concatenate([block.vocabulary, _BOUNDARY_HASHES])
    offsets = block.bounds + 2 * np.arange(len(block.bounds))
    tokens = np.full(offsets[-1], len(keys) - 1)
    tokens[offsets[:-1]] = len(keys) - 2
    tokens[np.arange(len(block.words)) + 2 * segment_ids(block.bounds) + 1] = (
        block.words
    )

    empty_context = np.zeros(len(keys), np.int64)
    levels = [Ngrams(keys, np.arange(len(keys)), empty_context, empty_context, tokens)]
    while len(levels) < order:
        previous = levels[-1]
        context = np.roll(previous.at, 1)
        context[offsets[:-1]] = -1
        ends = np.flatnonzero(context >= 0)
        codes, hashes = pd.factorize(
            combine_hashes(previous.keys[context[ends]], keys[tokens[ends]])
        )
        ngram_idx = np.full(len(tokens), -1)
        end_pos = np.empty(len(hashes), np.int64)
        ngram_idx[ends], end_pos[codes] = codes, ends
        levels.append(
            Ngrams(
                hashes,
                tokens[end_pos],
                context[end_pos],
                previous.at[end_pos],
                ngram_idx,
            )
        )
    return tokens, offsets, levels


def _count_ngrams(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's n-grams of the given length and their counts in its training texts."""
    _, offsets, levels = _extract_ngrams(block, length)
    keys, ngram_idx = levels[-1].keys, levels[-1].at
    is_train = np.repeat(
        block.rows.field("trains").to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    return keys, np.bincount(
        ngram_idx[is_train & (ngram_idx >= 0)], minlength=len(keys)
    )


def _build_automaton(
    levels: list[Ngrams],
    counts: list[np.ndarray],
    unigram_probs: np.ndarray,
    smoothing: Smoothing,
) -> Automaton:
    """Build the part of the automaton that covers these n-grams from their corpus counts."""
    # States are numbered by n-gram order: the root, then unigrams, then bigrams and so on.
    state_offsets = np.cumsum([_ROOT, 1, *(len(level.keys) for level in levels)])
    arcs = []
    failure_arcs = [([_ROOT], [0.0])]
    probs = unigram_probs
    for n, (level, count) in enumerate(zip(levels, counts)):
        if n > 0:
            context_count = counts[n - 1][level.context]
            prior = smoothing.prior(counts[n - 1])[level.context]
            probs = (count + prior * probs[level.shorter]) / (context_count + prior)
        source = state_offsets[n] + level.context
        target = state_offsets[n] + level.shorter
        if n + 1 < len(levels):
            prior = smoothing.prior(count)
            failure_arcs.append((target, np.log10(prior / (count + prior))))
            target = np.where(
                count > 0, state_offsets[n + 1] + np.arange(len(count)), target
            )
        has_arc = (count > 0) | (n == 0)
        arc_key = source << 32 | level.word
        arcs.append((arc_key[has_arc], target[has_arc], np.log10(probs[has_arc])))
    arc_keys, targets, weights = map(np.concatenate, zip(*arcs))
    return Automaton(
        pd.Index(arc_keys), targets, weights, *map(np.concatenate, zip(*failure_arcs))
    )
