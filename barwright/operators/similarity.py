"""Find tickers with similar returns using locality-sensitive hashing (LSH), avoiding a cross join.

Each return profile is hashed to a bit signature using random hyperplane projections
(Charikar, 2002). Two profiles at an angle t match on a bit with probability 1 - t / pi. Tickers
that match on a whole band of bits share a bucket. Full signatures are compared within each bucket,
and only close pairs are joined back to their profiles to compute the exact similarity.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_count,
    col,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
)

from barwright.operators.joins import join_lookup
from barwright.operators.tiles import TILE_KEY, replicate_to_tiles
from barwright.operators.vectors import iter_dense_chunks
from barwright.workspace import materialize, shuffle_partitions

_SIGNATURE_WORDS = 16
_SIGNATURE_BITS = 64 * _SIGNATURE_WORDS
_BUCKET_SIZE = 8
_BLOCK_SIZE = 4096
_SEED = 20_220_103


def find_similar_pairs(
    profiles: DataFrame,
    threshold: float = 0.8,
    recall: float = 0.99,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Find pairs of return profiles whose dot product, ``similarity``, is at least ``threshold``.

    Reported similarities are exact. A pair at the threshold is found with a probability of about
    ``recall``, and more similar pairs with a higher probability.
    """
    profiles = materialize(profiles)
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    bands = _choose_lsh_bands(profiles.count(), bit_match_prob, recall)
    signatures = profiles.mapInArrow(
        partial(_compute_signatures, bands),
        "ticker string, signature array<bigint>, buckets array<bigint>",
    )
    candidates = _find_candidate_pairs(
        materialize(signatures), bit_match_prob, block_size
    )

    candidate_tickers = candidates.select(
        explode(array("ticker_a", "ticker_b")).alias("ticker")
    )
    candidate_profiles = profiles.join(candidate_tickers.distinct(), "ticker")
    return_maps = []
    for side in "ab":
        lookup = candidate_profiles.toDF(
            *(f"{name}_{side}" for name in candidate_profiles.columns)
        )
        candidates = join_lookup(candidates, lookup, [f"ticker_{side}"])
        return_maps.append(map_from_arrays(f"days_{side}", f"returns_{side}"))
    products = map_values(map_zip_with(*return_maps, lambda _, a, b: a * b))
    similarity = aggregate(array_compact(products), lit(0.0), lambda acc, x: acc + x)
    # Materialize so that the filter does not recompute each similarity.
    scored = materialize(
        candidates.select("ticker_a", "ticker_b", similarity.alias("similarity"))
    )
    return scored.filter(col("similarity") >= threshold)


def _choose_lsh_bands(
    num_tickers: int, bit_match_prob: float, recall: float
) -> np.ndarray:
    """Choose each band's bit indices. Bands widen with the ticker count to keep buckets small."""
    band_width = max(4, math.ceil(math.log2(max(num_tickers, 1) / _BUCKET_SIZE)))
    num_bands = math.ceil(-math.log(1 - recall) / bit_match_prob**band_width)
    rng = np.random.default_rng(_SEED)
    return np.array(
        [
            rng.choice(_SIGNATURE_BITS, band_width, replace=False)
            for _ in range(num_bands)
        ]
    )


def _compute_signatures(
    bands: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        projections = np.zeros((batch.num_rows, _SIGNATURE_BITS))
        for days, chunk in iter_dense_chunks(batch):
            # Seed by day so that all tasks generate the same hyperplanes without a shared calendar.
            seeds = days.astype(np.uint32)
            projections += chunk @ [
                np.random.default_rng([_SEED, s]).normal(size=_SIGNATURE_BITS)
                for s in seeds
            ]
        bits = projections > 0
        signatures = np.packbits(bits, axis=1).view(np.int64)
        buckets = np.arange(len(bands))
        for bit_indices in bands.T:
            buckets = 2 * buckets + bits[:, bit_indices]
        yield pa.record_batch(
            {
                "ticker": batch["ticker"],
                "signature": list(signatures),
                "buckets": list(buckets),
            }
        )


def _find_candidate_pairs(
    signatures: DataFrame, bit_match_prob: float, block_size: int
) -> DataFrame:
    """Find pairs that share an LSH bucket and whose signatures have a small Hamming distance."""
    expected_distance = _SIGNATURE_BITS * (1 - bit_match_prob)
    max_distance = expected_distance + 4 * math.sqrt(expected_distance * bit_match_prob)
    members = signatures.select(
        "ticker", "signature", explode("buckets").alias("bucket")
    )
    tiles = replicate_to_tiles(members, ["bucket"], block_size)
    low = tiles.filter(col("block") == col("low_block")).alias("low")
    high = tiles.filter(col("block") == col("high_block")).alias("high")

    def hamming_distance(word_index: int) -> Column:
        return bit_count(
            col("low.signature")[word_index].bitwiseXOR(
                col("high.signature")[word_index]
            )
        )

    a, b = col("low.ticker"), col("high.ticker")
    is_canonical_pair = (col("low.block") != col("high.block")) | (a < b)
    # Pairs are small but expensive to score, so their partitions must not be coalesced by size.
    num_partitions = shuffle_partitions(signatures.sparkSession)
    return (
        low.join(high.hint("merge"), ["bucket", *TILE_KEY])
        .filter(
            is_canonical_pair
            & (
                sum(hamming_distance(i) for i in range(_SIGNATURE_WORDS))
                <= max_distance
            )
        )
        .select(least(a, b).alias("ticker_a"), greatest(a, b).alias("ticker_b"))
        .repartition(num_partitions, "ticker_a", "ticker_b")
        .distinct()
        .transform(materialize)
    )
