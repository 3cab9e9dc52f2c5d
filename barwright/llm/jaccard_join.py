"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

With shingles sorted by ascending frequency, two similar sets must overlap in their first few
shingles, the *prefix*. Sets with the same prefix and size have the same filter results, so they are
collapsed into one *group*. Filters run on group pairs, and only members of the remaining pairs are
verified (Bouros, Ge and Mamoulis, 2012). To distribute this:

- documents whose prefix contains only shingles unique to them, the majority, are pruned early;
- sets of equal size that differ at most in their unique shingles form a *duplicate group*, which
  is represented by a single *member*;
- members are bucketed into *cells* of bounded size, with near-duplicates co-located, and two cells
  are compared only if some of their groups may pass the filters;
- each task returns a spanning forest and a match count per member instead of the matching pairs.

Shingles are identified by 64-bit hashes. No candidate pair is dropped.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from barwright.llm.batches import sizes_to_offsets, combine_hashes, segment_ids
from barwright.llm.blocks import (
    Block,
    Lookup,
    count_in_corpus,
    map_blocks,
    store_blocks,
)
from barwright.llm.text import NULL_ID_SENTINEL, document_key, key_documents
from barwright.operators.components import component_roots
from barwright.operators.joins import join_lookup
from barwright.workspace import materialize_and_release

_KEY = "struct<id: bigint, content: bigint>"
_DUPLICATE_GROUP_KEY = ("shared_hash", "size")
_SHINGLES_PER_CELL = 250_000
_MATRIX_COLUMNS = 4096


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    cell_size: int = 512,
) -> DataFrame:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than ``shingle_words``
    yields one shingle. A null text or one without words yields none and matches nothing. Columns:

    - ``key``, ``doc_id`` and ``n_shingles``;
    - ``n_links``: the number of other rows that the document matches;
    - ``component_id``: the minimum id in its connected component, including its own;
    - ``is_first``: true for the minimum key in each component.

    Each row is treated as a document: duplicate rows match each other, rows that only share an id
    do not, and null ids sort last. ``cell_size`` does not affect the result.
    """
    similarity = Fraction(threshold).limit_denominator(10**6)
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    row = struct(
        document_key().alias("key"), col("doc_id").cast("bigint").alias("doc_id")
    )
    blocks = store_blocks(documents.select(row.alias("row"), "text"))
    # Upper bounds are sufficient: they give a consistent global order, and a count of 1 is exact.
    doc_freqs = count_in_corpus(
        blocks, partial(_count_documents, width=shingle_words), np.uint32
    )
    shingle_sets = materialize_and_release(
        map_blocks(
            blocks,
            [doc_freqs],
            partial(_build_ordered_sets, width=shingle_words, similarity=similarity),
            f"""key {_KEY}, doc_id bigint, size bigint, shared_hash bigint,
                prefix_size int, shared array<bigint>""",
        )
    )
    cells = _partition_into_cells(shingle_sets.where(col("prefix_size") > 0), cell_size)
    forest = materialize_and_release(
        _candidate_cell_pairs(cells, similarity).mapInArrow(
            partial(_compare_cell_pairs, similarity=similarity),
            f"node {_KEY}, root {_KEY}, links bigint",
        )
    )
    components = _assign_components(cells, forest, similarity)
    root = coalesce("root", "key")
    return join_lookup(
        shingle_sets.select("key", "doc_id", *_DUPLICATE_GROUP_KEY),
        components,
        _DUPLICATE_GROUP_KEY,
        "left",
    ).select(
        "key",
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("links", lit(0)).alias("n_links"),
        coalesce(nullif(root["id"], lit(NULL_ID_SENTINEL)), "doc_id").alias(
            "component_id"
        ),
        (root == col("key")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each connected component from :func:`jaccard_join`.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    root_keys = (
        jaccard_join(documents, shingle_words, threshold)
        .where("is_first")
        .select("key")
    )
    distinct_docs = key_documents(documents).dropDuplicates(["key"])
    return distinct_docs.join(root_keys.distinct(), "key", "left_semi").select("row.*")


def _shingle_sets(
    block: Block, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingles and its distinct (document, shingle) index pairs."""
    lengths = np.diff(block.bounds)
    offsets = sizes_to_offsets(np.maximum(lengths - width + 1, lengths > 0))
    doc_idx = segment_ids(offsets)
    starts = np.arange(len(doc_idx)) - offsets[doc_idx] + block.bounds[doc_idx]
    word_hashes = block.vocabulary[block.words]
    doc_length = lengths[doc_idx]
    hashes = word_hashes[starts]
    for step in range(1, width):
        extended = combine_hashes(hashes, word_hashes.take(starts + step, mode="clip"))
        hashes = np.where(step < doc_length, extended, hashes)
    codes, shingles = pd.factorize(hashes)
    pairs = np.sort(doc_idx << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return shingles, pairs >> 32, pairs & 0xFFFFFFFF


def _count_documents(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, codes = _shingle_sets(block, width)
    return shingles, np.bincount(codes)


def _build_ordered_sets(
    block: Block, lookups: list[Lookup], width: int, similarity: Fraction
) -> pa.Table:
    """Return each document's ``shared`` shingles, rarest first, and how many are in its prefix.

    Shingles unique to a document sort first and cannot match, so only their count is needed. If
    they fill the prefix, the document is pruned and ``shared`` is empty.
    """
    shingles, doc_idx, codes = _shingle_sets(block, width)
    doc_freqs = lookups[0](shingles)[codes]
    hashes = shingles.view(np.int64)[codes]
    n = len(block.rows)
    size = np.bincount(doc_idx, minlength=n)
    max_diff = size * (1 - similarity).numerator // (1 - similarity).denominator
    prefix_size = np.maximum(
        max_diff + 1 - np.bincount(doc_idx[doc_freqs == 1], minlength=n), 0
    )
    is_pruned = (prefix_size == 0)[doc_idx]
    is_shared = (doc_freqs > 1) & ~is_pruned
    # Hash all shingles of a pruned document so that it joins no duplicate group or hot key.
    shared_hash = np.zeros(n, np.int64)
    np.add.at(shared_hash, doc_idx, hashes * (is_shared | is_pruned))
    doc_idx = doc_idx[is_shared]
    doc_freqs = doc_freqs[is_shared]
    hashes = hashes[is_shared]
    offsets = np.searchsorted(doc_idx, np.arange(n + 1)).astype(np.int32)
    sorted_hashes = hashes[np.lexsort((hashes, doc_freqs, doc_idx))]
    return pa.table(
        {
            "key": block.rows.field("key"),
            "doc_id": block.rows.field("doc_id"),
            "size": size,
            "shared_hash": shared_hash,
            "prefix_size": np.minimum(prefix_size, size).astype(np.int32),
            "shared": pa.ListArray.from_arrays(offsets, sorted_hashes),
        }
    )


def _partition_into_cells(shingle_sets: DataFrame, cell_size: int) -> DataFrame:
    """Return one row of ``members`` per ``cell``. The ``cell`` key sorts by total shingle count.

    Sets are bucketed by their minimum shingle hash (``home``), which near-duplicates usually
    share. Oversized buckets are salted to split them into as many cells as needed.
    """
    shingle_sets = shingle_sets.withColumn("home", array_min("shared"))
    cells_needed = greatest(count("*") / cell_size, F.sum("size") / _SHINGLES_PER_CELL)
    oversized_buckets = (
        shingle_sets.select("home", *_DUPLICATE_GROUP_KEY)
        .distinct()
        .groupBy("home")
        .agg(ceil(cells_needed).alias("cells"))
        .where(col("cells") > 1)
    )
    members = shingle_sets.groupBy("home", *_DUPLICATE_GROUP_KEY, "prefix_size").agg(
        F.min("key").alias("node"),
        count("*").alias("twins"),
        first("shared").alias("shared"),
    )
    group_id = xxhash64("size", F.slice("shared", 1, col("prefix_size"))).alias("group")
    member = struct(
        "node", "twins", *_DUPLICATE_GROUP_KEY, "prefix_size", "shared", group_id
    )
    cell_id = xxhash64("home", pmod("shared_hash", coalesce("cells", lit(1))))
    return materialize_and_release(
        join_lookup(members, oversized_buckets, ["home"], "left")
        .groupBy(cell_id.alias("number"))
        .agg(F.sum("size").alias("load"), collect_list(member).alias("members"))
        .select(struct("load", "number").alias("cell"), "members")
    )


def _candidate_cell_pairs(cells: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the members (``hosts``, ``guests``) of each candidate pair of cells.

    ``guests`` is empty when a cell is compared with itself.
    """
    groups = (
        cells.select("cell", inline("members"))
        .select(
            "cell",
            "size",
            F.size("shared").alias("n"),
            F.slice("shared", 1, "prefix_size"),
        )
        .toDF("cell", "size", "n_shared", "prefix")
        .distinct()
    )
    # If this is the first common shingle, the overlap is limited to the rest of the set. That
    # bounds the size of a matching set, combining the length and positional filters.
    num, denom = similarity.as_integer_ratio()
    max_match_size = expr(f"(n_shared - pos) * {num + denom}L div {num} - size")
    postings = (
        groups.select("*", posexplode("prefix").alias("pos", "shingle"))
        .groupBy("shingle", "cell")
        .agg(F.min("size").alias("size"), F.max(max_match_size).alias("reach"))
    )
    # For the smaller set of a similar pair, the maximum match size is at least its own size.
    smaller_side = postings.where(col("reach") >= col("size")).alias("a")
    pairs = (
        smaller_side.join(postings.alias("b").hint("merge"), "shingle")
        .where("a.cell != b.cell AND a.reach >= b.size AND b.reach >= a.size")
        .select(least("a.cell", "b.cell"), greatest("a.cell", "b.cell"))
        .toDF("guest", "host")
        .distinct()
    )
    # Only the smaller cell is shuffled once per pair.
    cross_pairs = (
        pairs.join(cells.toDF("guest", "guests").hint("merge"), "guest")
        .join(cells.toDF("host", "hosts").hint("merge"), "host")
        .select("hosts", "guests")
    )
    self_pairs = cells.where(F.size("members") > 1).select(
        "members", F.slice("members", 1, 0)
    )
    return cross_pairs.union(self_pairs)


def _assign_components(
    cells: DataFrame, forest: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return each matched member's component ``root`` and per-document match count (``links``)."""
    num, denom = similarity.as_integer_ratio()
    duplicates_match = F.size("shared").cast("bigint") * (num + denom) >= 2 * num * col(
        "size"
    )
    n_matches = coalesce("links", lit(0)) + coalesce("twin_links", lit(0))
    return (
        cells.select(inline("members"))
        .select(
            "node",
            *_DUPLICATE_GROUP_KEY,
            when(duplicates_match, col("twins") - 1).alias("twin_links"),
        )
        .join(forest.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(component_roots(forest, "node", "root"), "node", "left")
        .select(
            *_DUPLICATE_GROUP_KEY,
            coalesce("root", "node").alias("root"),
            n_matches.alias("links"),
        )
        .where(col("links") > 0)
    )


def _compare_cell_pairs(
    batches: Iterator[pa.RecordBatch], similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["hosts"], batch["guests"]):
            members = pa.concat_arrays([left.values, right.values])
            src, dst = _find_similar_pairs(
                left.values, right.values or left.values, similarity
            )
            dst += len(left) if len(right) else 0
            if (is_canonical := src < dst).any():
                yield _forest(members, src[is_canonical], dst[is_canonical])


def _find_similar_pairs(
    a: pa.StructArray, b: pa.StructArray, similarity: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the indices of similar pairs by filtering group pairs and verifying their members."""
    num, denom = similarity.as_integer_ratio()

    def meets_threshold(
        overlap: np.ndarray, x: pa.StructArray, y: pa.StructArray
    ) -> np.ndarray:
        sizes = np.add.outer(x.field("size").to_numpy(), y.field("size").to_numpy())
        return overlap.astype(np.int64) * (num + denom) >= sizes * num

    (groups_a, group_idx_a), (groups_b, group_idx_b) = _collapse_groups(
        a
    ), _collapse_groups(b)
    n_shared = (
        pc.list_value_length(g.field("shared")).to_numpy() for g in (groups_a, groups_b)
    )
    group_candidates = meets_threshold(np.minimum.outer(*n_shared), groups_a, groups_b)
    group_candidates &= _count_overlaps(groups_a, groups_b, "prefix_size") > 0
    candidates = group_candidates[np.ix_(group_idx_a, group_idx_b)]
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    a, b = a.take(rows), b.take(columns)
    similar = candidates[np.ix_(rows, columns)] & meets_threshold(
        _count_overlaps(a, b, "size"), a, b
    )
    row, column = np.nonzero(similar)
    return rows[row], columns[column]


def _collapse_groups(members: pa.StructArray) -> tuple[pa.StructArray, np.ndarray]:
    """Return one representative per group and the group index of every member."""
    unique_groups = np.unique_all(members.field("group").to_numpy())
    return members.take(unique_groups.indices), unique_groups.inverse_indices


def _count_overlaps(
    a: pa.StructArray, b: pa.StructArray, limit_field: str
) -> np.ndarray:
    """Count the common shingles for each pair of members from ``a`` and ``b``.

    Only the first N shared shingles of a member are compared, with N read from ``limit_field``.
    """

    def explode_shingles(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        offsets = sizes_to_offsets(
            pc.list_value_length(members.field("shared")).to_numpy()
        )
        rows = segment_ids(offsets)
        mask = (
            np.arange(len(rows)) - offsets[rows]
            < members.field(limit_field).to_numpy()[rows]
        )
        return rows[mask], members.field("shared").flatten().to_numpy()[mask]

    (rows_a, shingles_a), (rows_b, shingles_b) = explode_shingles(a), explode_shingles(
        b
    )
    columns_b, shingles = pd.factorize(shingles_b)
    columns_a = pd.Index(shingles).get_indexer(shingles_a)
    overlaps = np.zeros((len(a), len(b)), np.int64)
    for start in range(0, len(shingles), _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, len(shingles) - start)
        left = _incidence_matrix(rows_a, columns_a - start, (len(a), width))
        right = _incidence_matrix(rows_b, columns_b - start, (len(b), width))
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def _incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape, np.float32)
    in_bounds = (columns >= 0) & (columns < shape[1])
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix


def _forest(
    members: pa.StructArray, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    """Return each matched member, the minimum node in its local component, and its match count."""
    endpoints = np.concatenate([src, dst])
    neighbors = np.concatenate([dst, src])
    nodes = members.field("node")
    sort_order = np.lexsort(
        (nodes.field("content").to_numpy(), nodes.field("id").to_numpy())
    )
    min_rank = np.argsort(sort_order)
    while (min_rank[src] != min_rank[dst]).any():
        np.minimum.at(min_rank, endpoints, min_rank[neighbors])
        min_rank = min_rank[sort_order[min_rank]]
    n_matches = np.bincount(
        endpoints, members.field("twins").to_numpy()[neighbors]
    ).astype(np.int64)
    matched = np.flatnonzero(n_matches)
    roots = nodes.take(sort_order[min_rank[matched]])
    return pa.record_batch(
        {"node": nodes.take(matched), "root": roots, "links": n_matches[matched]}
    )
