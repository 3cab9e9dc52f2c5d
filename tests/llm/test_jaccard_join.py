"""Test the grouped prefix join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from barwright.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    documents,
    replace_random_words,
    lowercase_ascii,
    make_edge_case_rows,
    prose,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows_of

RESULT_COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")


def make_shingles(words: list[str], width: int) -> set[tuple]:
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_jaccard_join(
    rows: list[tuple], width: int, threshold: str
) -> list[tuple]:
    shingle_sets = [
        make_shingles(split(lowercase_ascii(text)), width) for _, text in rows
    ]
    n_links = [0] * len(rows)
    components = [{i} for i in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and overlap >= Fraction(threshold) * (
            len(a) + len(b) - overlap
        ):
            n_links[i], n_links[j], merged = (
                n_links[i] + 1,
                n_links[j] + 1,
                components[i] | components[j],
            )
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[k][0] for k in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(s), n, root)
        for row, s, n, root in zip(rows, shingle_sets, n_links, component_ids)
    ]


def generate_duplicate_clusters(rng: random.Random) -> list[str]:
    """Generate exact and borderline duplicates, a transitive chain and texts sharing a passage."""
    texts = []
    for n_words in (8, 20, 60, 150, 400):
        original = prose(rng, n_words)
        texts += [
            replace_random_words(rng, original, rng.randint(0, 1 + n_words // 30))
            for _ in range(25)
        ]
        texts += [
            original.upper(),
            original + " ba",
            " ".join(original.split()[: n_words * 9 // 10]),
        ]
    chain = prose(rng, 260).split()
    passage = prose(rng, 80)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 160, 4)]
    return texts + [f"{passage} {prose(rng, rng.randint(1, 30))}" for _ in range(30)]


@pytest.mark.parametrize(
    ("width", "threshold", "cell_size"),
    [(3, "0.9", 512), (5, "0.8", 4), (1, "0.5", 16)],
)
def test_links_and_components_match_brute_force(spark, width, threshold, cell_size):
    rng = random.Random(width)
    texts = generate_duplicate_clusters(rng)
    edge_cases = make_edge_case_rows()
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *edge_cases,
        (None, texts[0]),
        (-5, replace_random_words(rng, edge_cases[7][1], 40)),
    ]
    joined = jaccard_join(
        with_conflicting_columns(documents(spark, rows)),
        width,
        float(threshold),
        cell_size,
    )
    assert_rows_equal(
        joined.select(*RESULT_COLUMNS), reference_jaccard_join(rows, width, threshold)
    )


def test_near_duplicates_differing_only_in_unique_words(spark):
    def make_variants(template: str, n_unique_words: int) -> list[str]:
        shared_words = [f"{template}{i}" for i in range(20)]
        return [
            " ".join(
                shared_words
                + [f"{template}-{variant}-{i}" for i in range(n_unique_words)]
            )
            for variant in range(6)
        ]

    # Variants of "a" link directly, "b" only via the unmodified template, and "c" not at all.
    rows = list(
        enumerate(
            make_variants("a", 1)
            + make_variants("b", 2)
            + make_variants("b", 0)
            + make_variants("c", 2)
        )
    )
    joined = jaccard_join(documents(spark, rows), 1, 0.9)
    assert_rows_equal(
        joined.select(*RESULT_COLUMNS), reference_jaccard_join(rows, 1, "0.9")
    )
    assert len(set(rows_of(joined, "component_id"))) == 1 + 1 + 6


def test_similarity_threshold_is_inclusive(spark, as_if_large):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h"),
    ]
    joined = jaccard_join(documents(spark, rows), 1, 0.9)
    assert_rows_equal(
        joined.select(*RESULT_COLUMNS), [(1, 10, 1, 1), (2, 9, 1, 1), (3, 8, 0, 3)]
    )


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    rng = random.Random(4)
    a, b, c = (prose(rng, 200) for _ in range(3))
    expected_rows = [(1, a), (3, b), (None, c), (7, None), (8, ""), (9, "")]
    duplicate_rows = [
        (2, a),
        (5, replace_random_words(rng, a, 1)),
        (None, a),
        (3, b),
        (None, c),
        (7, None),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(documents(spark, expected_rows + duplicate_rows))
    )
    assert_rows_equal(
        result, rows_of(with_conflicting_columns(documents(spark, expected_rows)))
    )


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert rows_of(jaccard_join(documents(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(documents(spark, []), threshold=0)
