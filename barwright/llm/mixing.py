"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words, and so a number of expected copies per document. Those
are summed along the source, shifted by one random offset, and a document is emitted once for each
whole number that its stretch of the sum crosses. Documents are lined up by size, so a source
misses its target by no more than its largest document. Only built-in functions run.

Neither a source nor the list of sources ever has to fit one task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    nanvl,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
)

from barwright.llm.text import document_key, key_documents, text_or_empty, extract_words
from barwright.operators.joins import join_lookup
from barwright.operators.ordering import with_global_row_number, with_running_totals
from barwright.workspace import materialize

# Adds a ``weight`` to a table with one row of ``source`` and ``source_size`` per source.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: dict[str, float], default: float = 0.0) -> Weighting:
    """Weigh sources by name; the null source and those not named get ``default``."""
    listed = map_from_arrays(
        lit(list(weights)), lit([float(w) for w in weights.values()])
    )
    weight = coalesce(try_element_at(listed, "source"), lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Deal out ``cycle`` again and again to the sources in code-point order, null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        placed = with_global_row_number(sources, [asc_nulls_last("source")], first=0)
        return placed.withColumn("weight", lit(list(cycle))[col("place") % len(cycle)])

    return weigh


def compute_source_targets(
    sources: DataFrame, share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Share out ``share`` of all ``source_size`` by ``weight``, as each source's ``target``.

    No target is above ``max_repeats`` times its source's size; the excess goes to the others by
    weight. A source whose weight is null, NaN or not positive gets nothing.
    """
    size = col("source_size")
    weight = col("weight")
    usable = greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
    sources = sources.select("source", "source_size", usable.alias("weight"))
    all_size, all_weight = sources.agg(F.sum(size), F.sum(weight)).first()
    # Sources fill up in the order of size over weight. Supposing that the first k are full
    # understates the words per unit of weight for every k but the true one.
    filling = with_running_totals(
        sources.filter(weight > 0),
        [size / weight, "source"],
        {"full_size": size, "full_weight": weight},
        inclusive=False,
    )
    words_left = share * lit(all_size).cast("double") - max_repeats * col("full_size")
    weight_left = greatest(lit(all_weight) - col("full_weight"), weight)
    level = filling.agg(F.max(words_left / weight_left)).first()[0] or 0.0
    return sources.withColumn(
        "target", least(size * float(max_repeats), weight * level)
    )


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """How many ``copies`` of each document the mix takes, without moving any text.

    Columns: ``key``, ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and
    ``copies``, which is at most ``max_repeats`` rounded up. A null source is a source of its own.
    A null text has size 0, and a source without words gets no copies. Documents of one size are
    ordered by a hash, so the result depends on the rows and the ``seed`` only. Repeated rows and
    null ids are sampled like any row. Other columns are ignored, and no rows give no rows.
    """
    size = F.size(extract_words(text_or_empty())).cast("bigint").alias("size")
    sized = documents.select(
        document_key("source").alias("key"), "doc_id", "source", size
    )
    order = ["source", "size", xxhash64("key", lit(seed)), "key"]
    lined_up = with_global_row_number(materialize(sized), order)
    sources = materialize(
        lined_up.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.min("place").alias("first_place")
        )
    )
    targets = compute_source_targets(
        weighting(sources.drop("first_place")), share, max_repeats
    )

    # A struct joins its null like any other value.
    stratum = struct("source").alias("stratum")
    per_source = targets.select(stratum, "source_size", "target").join(
        sources.select(stratum, "first_place"), "stratum"
    )
    rows = join_lookup(lined_up.select("*", stratum), per_source, ["stratum"])

    expected = coalesce(try_divide("target", "source_size"), lit(0.0))
    # Whole copies always cross as many boundaries. Summing only the fraction, which is the same
    # throughout a source, keeps rounding errors from adding a copy.
    whole = floor(expected)
    offset = pmod(xxhash64("source", lit(seed)), lit(2**32)) / 2**32
    before = col("place") - col("first_place")
    passed, reached = (
        floor(n * (expected - whole) + offset) for n in (before, before + 1)
    )
    copies = whole + (reached > passed).cast("bigint")
    return rows.select(*sized.columns, "source_size", "target", copies.alias("copies"))


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """The mixed corpus: each document as often as :func:`plan_mix` says.

    ``copy`` numbers the copies from 1 and replaces a column of that name. Rows that agree in id,
    source and text are sampled one by one, and their copies are numbered together.
    """
    taken = (
        plan_mix(documents, weighting, share, max_repeats, seed)
        .filter(col("copies") > 0)
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    return (
        key_documents(documents, "source")
        .dropDuplicates(["key"])
        .join(taken, "key")
        .select("row", explode(sequence(lit(1), "copies")).alias("copy"))
        .select(col("row").withField("copy", col("copy")).alias("row"))
        .select("row.*")
    )
