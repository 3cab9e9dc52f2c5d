"""Compute corpus-wide counts of words, n-grams or shingles and join them back to documents.

These counts grow with the corpus and cannot be broadcast, and one row per occurrence is many times
the size of the text. Documents are therefore packed into *blocks* of a few megabytes. Each block
pre-aggregates its counts and hash-partitions its distinct keys into *shards*. Each shard sums the
partial counts and returns the totals in the block's key order, so keys are shuffled only once. Even
a hot key costs only one entry per block.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from barwright.llm.batches import sizes_to_offsets, iter_batch_slices, split_words
from barwright.workspace import materialize, materialize_and_release, shuffle_partitions

BLOCK_BYTES = 4 * 2**20
_KEYS_PER_SHARD = 1_000_000
# Each count takes one byte in ``small``. This sentinel means it is the next value in ``large``.
_OVERFLOW = 255
_SHARD_COUNTS_SCHEMA = "block bigint, shard int, small binary, large binary"


class Block(NamedTuple):
    """Dictionary-encoded documents: ``words`` indexes a ``vocabulary`` of 64-bit hashes.

    Document ``i`` has the fields ``rows[i]`` and the words from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    rows: pa.StructArray
    words: np.ndarray
    vocabulary: np.ndarray
    bounds: np.ndarray


class ShardedCounts(NamedTuple):
    """Corpus-wide counts by block and shard. Sum ``distinct`` and ``total`` for corpus totals."""

    answers: DataFrame
    shards: int


# Maps keys to corpus-wide counts. Must be called with exactly the keys the block emitted, in order.
Lookup = Callable[[np.ndarray], np.ndarray]


def store_blocks(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack ``row`` (a struct) and ``text`` into materialized blocks, lowercasing ASCII letters."""
    row_type = texts.schema["row"].dataType.simpleString()

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], block_bytes):
                rows = batch["row"][row_slice]
                words = split_words(pc.ascii_lower(batch["text"][row_slice]))
                codes, vocabulary = pd.factorize(words.hashes())
                byte_planes = (
                    codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
                )
                yield pa.record_batch(
                    {
                        "rows": pa.ListArray.from_arrays([0, len(rows)], rows),
                        "n_words": [len(codes)],
                        "words": [pa.compress(byte_planes, "zstd", asbytes=True)],
                        "vocabulary": [vocabulary.tobytes()],
                        "bounds": [words.bounds.tobytes()],
                    }
                )

    schema = f"""rows array<{row_type}>, n_words bigint,
        words binary, vocabulary binary, bounds binary"""
    packed = texts.select("row", "text").mapInArrow(pack_blocks, schema)
    return materialize(packed.withColumn("block", monotonically_increasing_id()))


def count_in_corpus(
    blocks: DataFrame,
    count_in_block: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    key_type: type = np.uint64,
) -> ShardedCounts:
    """Aggregate the distinct 64-bit hashes and counts from ``count_in_block`` across all blocks.

    Setting ``key_type`` to ``np.uint32`` halves the shuffle size. A few keys in ten thousand then
    collide, so the counts become upper bounds.
    """
    n_partitions = shuffle_partitions(blocks.sparkSession)
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 1
    n_shards = n_partitions * math.ceil(n_words / (_KEYS_PER_SHARD * n_partitions))

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                keys, counts = count_in_block(_unpack_block(batch, row_idx))
                order, shard_ids, bounds = _group_by_shard(keys, n_shards)
                yield pa.record_batch(
                    {
                        "block": np.full(
                            len(shard_ids), batch["block"][row_idx].as_py()
                        ),
                        "shard": shard_ids.astype(np.int32),
                        **_encode_counts(counts[order], bounds),
                        "keys": binary_column(keys[order].astype(key_type), bounds),
                    }
                )

    def merge_partial_counts(partial_counts: pa.Table) -> pa.Table:
        codes, _ = pd.factorize(_concat_binary(partial_counts["keys"], key_type))
        totals = np.bincount(codes, _decode_counts(partial_counts)).astype(np.int64)
        is_first_row = np.arange(len(partial_counts)) == 0
        bounds = sizes_to_offsets(pc.binary_length(partial_counts["small"]).to_numpy())
        return pa.table(
            {
                "block": partial_counts["block"],
                "shard": partial_counts["shard"],
                **_encode_counts(totals[codes], bounds),
                "distinct": is_first_row * np.count_nonzero(totals),
                "total": is_first_row * totals.sum(),
            }
        )

    corpus_counts = (
        blocks.mapInArrow(emit_partial_counts, f"{_SHARD_COUNTS_SCHEMA}, keys binary")
        .repartitionById(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(
            merge_partial_counts,
            f"{_SHARD_COUNTS_SCHEMA}, distinct bigint, total bigint",
        )
    )
    return ShardedCounts(materialize_and_release(corpus_counts), n_shards)


def map_blocks(
    blocks: DataFrame,
    counts: Sequence[ShardedCounts],
    func: Callable[[Block, list[Lookup]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block, passing one lookup per entry in ``counts``."""
    shards_per_lookup = [entry.shards for entry in counts]

    def process_block(packed: pa.Table, block_counts: pa.Table) -> pa.Table:
        lookups = [
            _build_lookup(
                block_counts.filter(pc.equal(block_counts["question"], i)), n_shards
            )
            for i, n_shards in enumerate(shards_per_lookup)
        ]
        return func(_unpack_block(packed, 0), lookups)

    tagged = (
        entry.answers.withColumn("question", lit(i)) for i, entry in enumerate(counts)
    )
    all_counts = reduce(DataFrame.union, tagged)
    return (
        blocks.groupBy("block")
        .cogroup(all_counts.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each range of ``values`` as binary, so Spark shuffles it without decoding elements."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _concat_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _unpack_block(packed: pa.RecordBatch | pa.Table, row_idx: int) -> Block:
    n_words, words, vocabulary, bounds = (
        packed[name][row_idx].as_py()
        for name in ("n_words", "words", "vocabulary", "bounds")
    )
    byte_planes = np.frombuffer(pa.decompress(words, 4 * n_words, "zstd"), np.uint8)
    return Block(
        packed["rows"][row_idx].values,
        byte_planes.reshape(4, n_words).T.ravel().view("<i4"),
        np.frombuffer(vocabulary, np.uint64),
        np.frombuffer(bounds, np.int64),
    )


def _group_by_shard(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` by shard, the non-empty shard ids and their offsets."""
    shard = ((keys >> 32) % n_shards).astype(np.min_scalar_type(n_shards))
    sizes = np.bincount(shard)
    return (
        np.argsort(shard, kind="stable"),
        np.flatnonzero(sizes),
        sizes_to_offsets(sizes[sizes > 0]),
    )


def _encode_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    large = np.flatnonzero(counts >= _OVERFLOW)
    return {
        "small": binary_column(np.minimum(counts, _OVERFLOW).astype(np.uint8), bounds),
        "large": binary_column(
            counts[large].astype(np.int64), np.searchsorted(large, bounds)
        ),
    }


def _decode_counts(encoded: pa.Table) -> np.ndarray:
    counts = _concat_binary(encoded["small"], np.uint8).astype(np.int64)
    counts[counts == _OVERFLOW] = _concat_binary(encoded["large"], np.int64)
    return counts


def _build_lookup(block_counts: pa.Table, n_shards: int) -> Lookup:
    def lookup_totals(keys: np.ndarray) -> np.ndarray:
        totals = np.empty(len(keys), np.int64)
        totals[_group_by_shard(keys, n_shards)[0]] = _decode_counts(
            block_counts.sort_by("shard")
        )
        return totals

    return lookup_totals
