"""Quality rules that compare a document with what is usual in its language.

A document has two histograms: of its characters over a few classes, and of its words over the
language's most common words and "any other". Symbol noise, shouting, menus and stuck generators
lie far from the language's own histograms in Jensen-Shannon distance. Only built-in functions run.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    greatest,
    grouping,
    length,
    lit,
    log2,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from barwright.llm.text import WORD_PATTERN, text_or_empty, with_computed, extract_words
from barwright.operators.joins import join_lookup
from barwright.operators.ordering import top_k_per_group
from barwright.workspace import materialize

_WHITE_SPACE = r"[\s\p{Z}]"
# Small or caseless letters, white space, sentence punctuation, capitals, digits. A last class
# holds every other character.
CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    _WHITE_SPACE,
    r"""[.,;:'"()\-]""",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
)
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityThresholds:
    """The least length that can be judged, and the greatest distances of a long document."""

    min_words: int = 50
    min_characters: int = 100
    max_character_distance: float = 0.25
    max_word_distance: float = 0.3


def build_language_references(
    documents: DataFrame, common_words: int = 16, min_words: int = 1000
) -> DataFrame:
    """The histograms of each ``lang``, counted over all of ``documents``.

    Columns: ``lang``, ``class_counts``, ``common_words`` (ties go to the lesser word) and
    ``word_counts``, whose last entry counts all other words. A language with fewer than
    ``min_words`` words has no row. The row with a null language holds the character classes of the
    whole table and no words.
    """
    classes = _with_class_counts(
        documents.select("lang", text_or_empty().alias("text"))
    )
    sums = array(*(F.sum(col("classes")[i]) for i in range(len(CHARACTER_CLASSES) + 1)))
    characters = (
        classes.rollup("lang")
        .agg(sums.alias("class_counts"), grouping("lang").alias("overall"))
        .filter(col("lang").isNotNull() | (col("overall") == 1))
    )
    vocabulary = (
        documents.filter(col("lang").isNotNull())
        .select("lang", explode(extract_words(col("text"))).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("uses"))
        .transform(materialize)
    )
    totals = vocabulary.groupBy("lang").agg(F.sum("uses").alias("all_uses"))
    leaders = (
        top_k_per_group(vocabulary, ["lang"], [desc("uses"), "word"], common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("place", "word", "uses"))).alias("top"))
    )
    return (
        characters.join(leaders.join(totals, "lang"), "lang", "left")
        .filter(col("lang").isNull() | (col("all_uses") >= min_words))
        .select(
            "lang",
            "class_counts",
            col("top.word").alias("common_words"),
            _with_remainder(col("top.uses"), col("all_uses")).alias("word_counts"),
        )
    )


def evaluate_quality(
    documents: DataFrame,
    references: DataFrame | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Measure every document and say whether it is ``typical`` of its language.

    ``references`` come from :func:`language_references`, by default of the documents themselves.
    Beside ``doc_id`` the result has:

    - ``n_words``, ``word_chars`` and ``n_symbols``;
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words inside a run of three that the text has more than once;
    - ``character_distance`` and ``word_distance``, from 0 to 1, null for an empty histogram;
    - ``typical``: long enough to be judged and within both limits. The limits widen by the
      distance that chance alone gives a short text.

    A null or empty text has zero counts and is not typical. Where the language is null or has no
    reference, characters are compared with the whole table's and words are not compared.
    Repeated rows and null ids are judged like any row, on the whole text. Other columns are
    ignored, and no rows give no rows.
    """
    references = materialize(
        build_language_references(documents) if references is None else references
    )
    overall = references.filter(col("lang").isNull()).select("class_counts").scalar()
    texts = documents.select("doc_id", "lang", text_or_empty().alias("text"))
    text = col("text")
    words = col("words")
    lines = col("lines")
    rows = join_lookup(texts, references, ["lang"], "left")
    rows = with_computed(
        _with_class_counts(
            rows.withColumn("class_counts", coalesce("class_counts", overall))
        ),
        words=extract_words(text),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        longest=array_max(transform("common_words", octet_length)),
    )
    n_words = size(words).cast("bigint")
    short = F.filter(words, lambda word: octet_length(word) <= col("longest"))
    rows = with_computed(rows, runs=_sorted_trigrams(words), short=short)
    uses = transform(
        "common_words", lambda word: _count_occurrences(word, col("short"))
    )
    rows = with_computed(
        rows, uses=uses, n_repeat_words=_count_words_in_repeated_trigrams(col("runs"))
    )
    rows = with_computed(
        rows,
        n_words=n_words,
        n_characters=length(text),
        word_chars=length(concat_ws("", words)).cast("bigint"),
        n_symbols=length(regexp_replace("others", f"[^{SYMBOLS}]+", "")).cast("bigint"),
        n_dup_lines=(size(lines) - size(array_distinct(lines))).cast("bigint"),
        character_distance=jensen_shannon_distance(col("classes"), col("class_counts")),
        word_distance=jensen_shannon_distance(
            _with_remainder(col("uses"), n_words), col("word_counts")
        ),
    )
    typical = (
        (col("n_words") >= limits.min_words)
        & (col("n_characters") >= limits.min_characters)
        & _is_within_limit(
            "character_distance",
            limits.max_character_distance,
            "classes",
            "n_characters",
        )
        & _is_within_limit(
            "word_distance", limits.max_word_distance, "word_counts", "n_words"
        )
    )
    return rows.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("character_distance", "word_distance"),
        typical.alias("typical"),
    )


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """The base-2 Jensen-Shannon distance of two histograms; null if either is null or all zero."""

    def shares(histogram: Column) -> Column:
        return transform(
            histogram, lambda count: try_divide(count, _array_sum(histogram))
        )

    def surprise(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        shares(counts),
        shares(other_counts),
        lambda p, q: (surprise(p, q) + surprise(q, p)) / 2,
    )
    return sqrt(F.abs(aggregate(terms, lit(0.0), lambda total, term: total + term)))


def _count_occurrences(word: Column, words: Column) -> Column:
    return (size(words) - size(array_remove(words, word))).cast("bigint")


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), lambda total, count: total + count)


def _with_remainder(counts: Column, total: Column) -> Column:
    return concat(counts, array(total - _array_sum(counts)))


def _is_within_limit(
    distance: str, limit: float, histogram: str, observations: str
) -> Column:
    """Whether ``distance`` is null or no more than ``limit`` and twice the sampling noise.

    A sample of n from k bins diverges from its own source by (k - 1) / (8 n ln 2) on average.
    """
    noise = try_divide(size(histogram) - 1, col(observations) * (8 * math.log(2)))
    return coalesce(col(distance) <= sqrt(limit**2 + 2 * noise), lit(True))


def _with_class_counts(texts: DataFrame) -> DataFrame:
    """Add ``classes``, by removing one class after another, and the ``others`` that are left."""
    left = [
        "unspaced",
        *(f"without_{n}" for n in range(len(CHARACTER_CLASSES) - 1)),
        "others",
    ]
    # Spaces go first and without a pattern, which leaves far fewer runs to match.
    texts = with_computed(texts, unspaced=replace("text", lit(" ")))
    for before, after, pattern in zip(left, left[1:], CHARACTER_CLASSES):
        texts = with_computed(
            texts, **{after: regexp_replace(before, f"{pattern}+", "")}
        )
    counts = [length(before) - length(after) for before, after in zip(left, left[1:])]
    counts[CHARACTER_CLASSES.index(_WHITE_SPACE)] += length("text") - length("unspaced")
    return with_computed(texts, classes=array(*counts, length("others"))).drop(
        *left[:-1]
    )


def _sorted_trigrams(words: Column) -> Column:
    """Every run of three words with its ``start``, equal runs side by side."""
    count = greatest(size(words) - 2, lit(0))
    first, second, third = (F.slice(words, place, count) for place in (1, 2, 3))
    starts = F.slice(sequence(lit(0), count), 1, count)
    fields = {"first": first, "second": second, "third": third, "start": starts}
    return sort_array(
        arrays_zip(*(value.alias(name) for name, value in fields.items()))
    )


def _count_words_in_repeated_trigrams(runs: Column) -> Column:
    def equals_next(place: Column) -> Column:
        this = get(runs, place)
        following = get(runs, place + 1)
        same = [this[word] == following[word] for word in ("third", "second", "first")]
        return same[0] & same[1] & same[2]

    def words_of_both(place: Column) -> Column:
        return array(
            *(runs[place + run]["start"] + word for run in (0, 1) for word in (0, 1, 2))
        )

    twins = F.filter(sequence(lit(0), size(runs)), equals_next)
    return size(array_distinct(flatten(transform(twins, words_of_both)))).cast("bigint")
