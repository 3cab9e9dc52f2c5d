"""Test the prefix-filtered join against a sliding-window reference implementation."""

import random
import re
from collections import defaultdict

import pytest

from barwright.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from barwright.llm.tables import CORPUS_SCHEMAS
from barwright.workspace import small_table
from tests.llm.corpus import (
    documents,
    replace_random_words,
    lowercase_ascii,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows_of


def benchmark(spark, items: list[tuple]):
    return with_conflicting_columns(
        small_table(spark, items, CORPUS_SCHEMAS["benchmark"])
    )


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    ngram_index = defaultdict(set)
    words = tokenize(text)
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        for start in range(max(len(item) - 12, bool(item))):
            ngram_index[item[start : start + 13]].add(item_id)
    spans = [
        (i, i + n)
        for i in range(len(words))
        for n in range(1, 14)
        if i + n <= len(words)
    ]
    spans = [(start, end) for start, end in spans if words[start:end] in ngram_index]
    n_matched_words = len({position for span in spans for position in range(*span)})
    item_ids = sorted(
        {item_id for a, b in spans for item_id in ngram_index[words[a:b]]} - {None}
    )
    return (
        len(words),
        n_matched_words,
        spans,
        item_ids,
        0 < len(words) <= 20 * n_matched_words,
    )


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(shingle_words=1, broadcast_rows=40)]
)
def test_matches_sliding_window_reference(spark, rule):
    rng = random.Random(12)
    long_item = prose(rng, 50)
    short_item = prose(rng, 7)
    null_id_item = prose(rng, 13)
    items = [
        (10, long_item),
        (9, long_item[30:]),
        (2, short_item),
        (2, "Solo"),
        (3, "ba É"),
        (None, null_id_item),
    ]
    items += [(10, long_item), (4, None), (5, "?!"), (6, "na " * 20)]
    words = tokenize(long_item)
    texts = [
        long_item.upper(),
        "-".join(words[:13]),
        " ".join(words[:12]),
        " ".join(words[-13:]),
    ]
    texts += [
        " ".join(reversed(words)),
        replace_random_words(rng, long_item, 2),
        null_id_item,
        "BA É ba é",
        "na " * 15,
    ]
    texts += [
        f"{prose(rng, 3000)} {short_item} {short_item}",
        "solo" + " x" * 19,
        "solo" + " x" * 20,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, short_item),
        (None, long_item),
        *make_edge_case_rows(),
    ]
    result = find_contamination(
        with_conflicting_columns(documents(spark, rows)), benchmark(spark, items), rule
    )
    assert_rows_equal(
        result, [(i, *reference_contamination(text, items)) for i, text in rows]
    )


def test_drop_contaminated_preserves_clean_rows(spark, as_if_large):
    item = prose(random.Random(13), 30)
    clean_docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (1, item + " x" * 571)])
    )
    docs = clean_docs.union(
        with_conflicting_columns(
            documents(spark, [(1, item + " x" * 570), (None, item)])
        )
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark(spark, [(1, item)])), rows_of(clean_docs)
    )


def test_handles_empty_tables(spark):
    result = find_contamination(documents(spark, [(1, "ba de")]), benchmark(spark, []))
    assert rows_of(result) == [(1, 2, 0, [], [], False)]
    assert (
        rows_of(find_contamination(documents(spark, []), benchmark(spark, [(1, "ba")])))
        == []
    )
