"""Convert multi-party dialogues into chat training examples, one per speaker's perspective.

In each example, the target speaker is the assistant, the other speakers are named users, and the
loss is computed only on the target speaker's messages::

    <|im_start|>user name=ana
    Shall we start?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
)

from barwright.llm.text import text_or_empty, with_computed
from barwright.operators.joins import join_lookup
from barwright.operators.ordering import with_global_row_number

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"

_TURN_ORDER = ("unnumbered", "turn", "role", "text")


def rotate_perspectives(
    conversations: DataFrame, turns_per_part: int = 256
) -> DataFrame:
    """Render each conversation (``conv_id``, ``turn``, ``role``, ``text``) once per speaker.

    Returns ``conv_id``, ``speaker``, ``part``, ``n_turns``, ``text`` and ``loss_spans``. The spans
    form the loss mask: the zero-based ``start`` and ``end`` code point offsets of each of the
    speaker's messages, including its end token. Conversations are split into parts of
    ``turns_per_part`` turns, numbered from 0, so they need not fit in one task. Concatenating the
    parts in order gives the full conversation.

    Every role except ``system`` is a speaker, and a conversation with no speakers produces no rows.
    Null roles become ``unknown``, null text is treated as empty, and null ids form one
    conversation. Null turn numbers sort last, ties are broken by role and text, and duplicate rows
    are kept as separate turns. Text is never truncated, other columns are ignored, and empty input
    produces an empty result.

    To prevent special-token injection, names are URL-encoded, and ``<|`` and ``<\\`` in text are
    escaped by inserting a backslash.
    """
    turns = conversations.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit(UNKNOWN_SPEAKER)).alias("role"),
        regexp_replace(text_or_empty(), r"<(?=[|\\])", r"<\\").alias("text"),
    )
    long_conversations = (
        turns.groupBy("conversation")
        .agg((count("*") > turns_per_part).alias("is_long"))
        .filter("is_long")
    )
    turns = join_lookup(turns, long_conversations, ["conversation"], "left")
    views = _single_part_views(turns.filter(col("is_long").isNull())).unionByName(
        _many_part_views(turns.filter("is_long"), turns_per_part)
    )
    messages = col("messages")
    rendered = transform(messages, lambda m: concat(m["header"], m["body"], lit("\n")))
    return with_computed(views, messages=transform("turns", _render_message)).select(
        "conversation.conv_id",
        "speaker",
        "part",
        size(messages).alias("n_turns"),
        concat_ws("", rendered).alias("text"),
        _loss_spans(messages).alias("loss_spans"),
    )


def _group_turns_by_part(turns: DataFrame, part: Column) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns")
    return turns.groupBy("conversation", part.cast("bigint").alias("part")).agg(
        sorted_turns
    )


def _single_part_views(turns: DataFrame) -> DataFrame:
    speakers = array_except("turns.role", lit([SYSTEM]))
    return _group_turns_by_part(turns, lit(0)).withColumn("speaker", explode(speakers))


def _many_part_views(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations by global row number. Speakers also get parts they have no turns in."""
    ranked = with_global_row_number(turns, ["conversation", *_TURN_ORDER])
    first_ranks = ranked.groupBy("conversation").agg(F.min("place").alias("opening"))
    part = floor((col("place") - col("opening")) / turns_per_part)
    parts = _group_turns_by_part(
        join_lookup(ranked, first_ranks, ["conversation"]), part
    )
    speakers = ranked.select("conversation", col("role").alias("speaker")).distinct()
    return join_lookup(
        parts, speakers.filter(col("speaker") != SYSTEM), ["conversation"]
    )


def _render_message(turn: Column) -> Column:
    is_assistant = turn["role"] == col("speaker")
    role = (
        when(is_assistant, "assistant")
        .when(turn["role"] == SYSTEM, SYSTEM)
        .otherwise(concat(lit("user name="), url_encode(turn["role"])))
    )
    return struct(
        concat(lit(START), role, lit("\n")).alias("header"),
        concat(turn["text"], lit(END)).alias("body"),
        is_assistant.alias("is_own"),
    )


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(message["header"])
        end = start + length(message["body"])
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(message["is_own"], array_append(acc["spans"], span))
        return struct(
            (end + 1).alias("length"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return aggregate(messages, initial_state, accumulate_spans)["spans"]
