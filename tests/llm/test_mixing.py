"""Tests for source target allocation and the guarantees of systematic sampling."""

import random
from itertools import cycle

import pytest

from barwright.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
    compute_source_targets,
)
from barwright.workspace import small_table
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_rows_equal, rows_of


def reference_mix_allocation(sources: list[tuple]) -> list[tuple]:
    remaining, uncapped, targets = (
        sum(size for _, size, _ in sources),
        list(sources),
        [],
    )
    while True:
        size_per_weight = remaining / sum(weight for *_, weight in uncapped)
        capped = [
            source for source in uncapped if source[2] * size_per_weight > 3 * source[1]
        ]
        if not capped:
            return targets + [
                (name, weight * size_per_weight) for name, _, weight in uncapped
            ]
        targets += [(name, 3.0 * size) for name, size, _ in capped]
        remaining -= sum(3 * size for _, size, _ in capped)
        uncapped = [source for source in uncapped if source not in capped]


def test_targets_match_iterative_reallocation(spark, as_if_large):
    rng = random.Random(10)
    sizes = [int(rng.paretovariate(0.6)) - 1 for _ in range(80)]
    sources = [
        (f"s{i}", size, rng.choice([5, 2, 1, 0])) for i, size in enumerate(sizes)
    ]
    sources_df = small_table(
        spark, sources, "source string, source_size bigint, weight int"
    )
    assert_rows_equal(
        compute_source_targets(sources_df).select("source", "target"),
        reference_mix_allocation(sources),
    )


def test_each_source_is_within_one_document_of_target(spark, as_if_large):
    rng = random.Random(11)
    names = rng.choices(["hot", "Z", "a", "é", None], [60, 1, 15, 15, 9], k=900)
    rows = [(i, "ba " * rng.randint(0, 90), "xx", name) for i, name in enumerate(names)]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (900, None, None, "void"), *make_edge_case_rows()])
    )
    plan_df = plan_mix(docs_df, cyclic_weights([5, 2, 1]))
    assert_rows_equal(
        plan_df, rows_of(plan_mix(docs_df.repartition(7), cyclic_weights([5, 2, 1])))
    )

    sources = dict(list(plan_df.toPandas().fillna({"source": "￿"}).groupby("source")))
    assert sum(map(len, sources.values())) == docs_df.count()
    weights = zip(sorted(sources), cycle([5, 2, 1]))
    weighted_sources = [
        (name, sources[name]["size"].sum(), weight) for name, weight in weights
    ]
    for name, target in reference_mix_allocation(weighted_sources):
        size = sources[name]["size"]
        copies = sources[name]["copies"]
        assert list(sources[name]["target"].unique()) == [pytest.approx(target)]
        assert abs(size @ copies - target) <= size.max()
        assert copies.max() <= min(3, copies.min() + 1)


def test_upsampling_duplicates_entire_rows(spark):
    rows = [(1, "a b", "xx", "up")] * 2 + [
        (None, "c d", None, "up"),
        (3, "e " * 6, "xx", None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_sources(docs_df, named_weights({"up": 1}))
    assert mixed_df.columns == docs_df.columns
    assert_rows_equal(
        mixed_df.drop("copy"), rows_of(docs_df.where("source = 'up'").drop("copy")) * 2
    )
    assert_rows_equal(
        mixed_df.where("doc_id = 1").select("copy"), [(1,), (2,), (3,), (4,)]
    )


def test_handles_empty_input(spark):
    assert rows_of(mix_sources(documents(spark, []), cyclic_weights([1]))) == []
