"""Count tokens without tokenising the full corpus.

A tokenizer never merges across certain boundaries, such as the space before a word. Texts are split
at these boundaries into *pre-tokens*, each distinct pre-token is tokenised once, and the token
counts are joined to each document's pre-token frequencies. No token ids are stored or shuffled.

The most frequent pre-tokens, which would be hot join keys, are looked up map-side in a broadcast
table of bounded size. The rest go through a shuffle join.
"""

import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    floor,
    inline,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from barwright.llm.batches import (
    build_byte_mask,
    strings_from_offsets,
    segment_ids,
    iter_batch_slices,
    text_bytes,
)
from barwright.workspace import materialize_and_release

_BATCH_BYTES = 4 * 2**20
_MAX_BROADCAST_TOKEN_BYTES = 32

_VISIBLE = build_byte_mask(bytes(range(0x21, 0x7F)))
_LETTER = build_byte_mask(string.ascii_letters.encode())
_PUNCTUATION = build_byte_mask(b".,;:!?")
# Includes the UTF-8 lead bytes of all non-ASCII whitespace characters.
_MAY_BE_SPACE = build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")

_PROBE_TEXT = "It's 42, isn't it?\nYes.  Straße  café!\n\n (a) b;c <|endoftext|> é."


def load_tokenizer(filename: str, directory: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
    )


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, broadcast_rows: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    The count matches running ``tokenizer`` on the full text without truncation, padding or added
    special tokens. A null or empty text has zero tokens. Duplicate rows and rows with a null or
    duplicate id are counted separately, extra columns are ignored, and empty input gives an empty
    result. Invalid UTF-8 bytes count as the replacement character.
    ``broadcast_rows`` caps the size of the broadcast table and does not affect the result.

    Raises ``ValueError`` if the tokenizer merges across pre-token boundaries in a probe text.
    """
    tokenizer = Tokenizer.from_str(tokenizer.to_str())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = pa.array([_PROBE_TEXT])
    if sum(_encoded_lengths(tokenizer, pre_tokenize(probe)[0])) != sum(
        _encoded_lengths(tokenizer, probe)
    ):
        raise ValueError(
            "this tokenizer does not split at spaces, line ends and punctuation"
        )

    documents = documents.select("doc_id", make_valid_utf8("text").alias("text"))
    vocabulary = _build_vocabulary(documents, tokenizer)
    frequencies = _pre_token_frequencies(
        documents, _most_frequent_pre_tokens(vocabulary, broadcast_rows)
    )
    # Carry document totals on a zero-count sentinel entry, with a hashed join key to avoid skew.
    sentinel = struct(
        F.hex(F.hash("doc_id", "content")).alias("pre_token"), lit(0).alias("uses")
    )
    entries = frequencies.select("*", inline(array_prepend("rare", sentinel))).select(
        *("doc_id", "content", "pre_token", "uses"),
        *(
            when(col("uses") == 0, col(name)).alias(name)
            for name in ("n_bytes", "common")
        ),
    )
    return (
        entries.join(
            vocabulary.select("pre_token", "pieces").hint("merge"), "pre_token", "left"
        )
        .groupBy("doc_id", "content")
        .agg(
            F.count("n_bytes").alias("rows"),
            F.max("n_bytes").alias("n_bytes"),
            F.sum(coalesce("common", col("uses") * col("pieces"))).alias("tokens"),
        )
        .withColumn("repeat", explode(sequence(lit(1), "rows")))
        .select("doc_id", "n_bytes", expr("tokens div rows").alias("n_tokens"))
    )


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens of ``texts`` in order, and the offsets that delimit each text.

    Texts are split before a space that precedes a word, before a newline that follows a word, and
    between a letter and sentence punctuation.
    """
    data, offsets = text_bytes(texts)
    before, after = data[:-1], data[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (_LETTER[before] & _PUNCTUATION[after]) | (
        _VISIBLE[before] & (after == ord("\n"))
    )
    is_split[: len(before)] |= (before == ord(" ")) & ~_MAY_BE_SPACE[after]
    is_split[offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return strings_from_offsets(data, split_offsets), np.searchsorted(
        split_offsets, offsets
    )


def _encoded_lengths(tokenizer: Tokenizer, texts: pa.Array) -> list[int]:
    return [
        len(tokenizer.encode(text, add_special_tokens=False))
        for text in texts.to_pylist()
    ]


def _build_vocabulary(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``pre_token``, its frequency (``uses``) and token count (``pieces``)."""
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"], _BATCH_BYTES):
                pre_tokens, counts = pc.value_counts(
                    pre_tokenize(batch["text"][chunk])[0]
                ).flatten()
                yield pa.record_batch(
                    {"pre_token": pre_tokens.cast(pa.string()), "uses": counts}
                )

    @arrow_udf("bigint")
    def token_count_udf(texts: pa.Array) -> pa.Array:
        return pa.array(_encoded_lengths(tokenizer_bc.value, texts), pa.int64())

    return materialize_and_release(
        documents.select("text")
        .mapInArrow(count_pre_tokens, "pre_token string, uses bigint")
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("pieces", token_count_udf("pre_token"))
    )


def _most_frequent_pre_tokens(vocabulary: DataFrame, max_rows: int) -> pa.Table:
    """Return at most ``max_rows`` short pre-tokens, using a power-of-two minimum frequency."""
    log_freq = floor(log2("uses"))
    candidates = vocabulary.filter(
        octet_length("pre_token") <= _MAX_BROADCAST_TOKEN_BYTES
    )
    total_rows, cutoff = 0, 64
    for exponent, count in sorted(
        candidates.groupBy(log_freq).count().collect(), reverse=True
    ):
        total_rows += count
        cutoff = exponent if total_rows <= max_rows else cutoff
    return (
        candidates.filter(log_freq >= cutoff)
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _pre_token_frequencies(
    documents: DataFrame, frequent_pre_tokens: pa.Table
) -> DataFrame:
    """Per document, sum the tokens in ``common`` pre-tokens and count each ``rare`` pre-token."""
    lookup_bc = documents.sparkSession.sparkContext.broadcast(frequent_pre_tokens)

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        pre_tokens, offsets = pre_tokenize(batch["text"])
        encoded = pre_tokens.dictionary_encode()
        dictionary = encoded.dictionary.cast(pa.string())
        codes = encoded.indices.to_numpy()
        pairs, counts = np.unique(
            segment_ids(offsets) << 32 | codes, return_counts=True
        )
        doc_index, code = pairs >> 32, pairs & 0xFFFFFFFF
        lengths = lookup_bc.value["pieces"].take(
            pc.index_in(dictionary, lookup_bc.value["pre_token"])
        )
        n_tokens = lengths.fill_null(-1).to_numpy()[code]
        is_rare = n_tokens < 0
        entries = pa.StructArray.from_arrays(
            [dictionary.take(code[is_rare]), pa.array(counts[is_rare])],
            ["pre_token", "uses"],
        )
        entry_offsets = np.searchsorted(doc_index[is_rare], np.arange(len(offsets)))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "content": batch["content"],
                "n_bytes": pc.binary_length(batch["text"])
                .fill_null(0)
                .cast(pa.int64()),
                "common": np.bincount(
                    doc_index, counts * n_tokens * ~is_rare, len(batch)
                ).astype(np.int64),
                "rare": pa.ListArray.from_arrays(
                    entry_offsets.astype(np.int32), entries
                ),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                count_batch(batch[chunk])
                for chunk in iter_batch_slices(batch["text"], _BATCH_BYTES)
            )

    schema = """doc_id bigint, content bigint, n_bytes bigint, common bigint,
        rare array<struct<pre_token: string, uses: bigint>>"""
    columns = col("doc_id").cast("bigint"), xxhash64("text").alias("content"), "text"
    return documents.select(*columns).mapInArrow(count_partition, schema)
