"""Ingest CSV price files with varying schemas from a folder or the ``bar_files`` archive table.

Spark's CSV reader applies one header to all files, so it would misread a file with a different
column order. Instead, files are first split into *lines*, each carrying its file's header:

``file_id``, ``file_name``, ``delivered_at``
    The delivery metadata.
``header``, ``layout``
    The file's column names, and each bar column's 1-based position among them (0 if absent).
``line_no``, ``line``
    The line number and text, without the line terminator. The header is line 1.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    first,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from barwright.functions.parsing import (
    type_match_conditions,
    parse_date,
    parse_price,
    parse_volume,
    split_fields,
    unquote,
)
from barwright.operators.joins import join_lookup
from barwright.operators.ordering import with_running_totals
from barwright.schema import CSV_COLUMN_NAMES, MEASURE_COLUMNS, PRICE_COLUMNS
from barwright.workspace import materialize

_DELIVERY = ("file_id", "file_name", "delivered_at")
_FILE = (*_DELIVERY, "header", "layout")
PARSERS = {
    "trade_date": parse_date,
    **dict.fromkeys(PRICE_COLUMNS, parse_price),
    "volume": parse_volume,
}
_LINES_PER_CHUNK = 2000
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def explode_archive_lines(deliveries: DataFrame) -> DataFrame:
    """Explode a table with one whole file per row, in ``csv_text``, into one row per line.

    Files are repartitioned in chunks of lines so that large files are parsed in parallel.
    """
    text = replace(_strip_byte_order_mark(col("csv_text")), lit("\r\n"), lit("\n"))
    chunk_pattern = rf"\n([^\n]*+(?:\n[^\n]*+){{0,{_LINES_PER_CHUNK - 1}}}+)"
    chunks = regexp_extract_all(concat(lit("\n"), "text"), lit(chunk_pattern))
    line_no = col("chunk_no").cast("bigint") * _LINES_PER_CHUNK + col("position") + 1
    return (
        deliveries.filter(~col("csv_text").isin("", _BYTE_ORDER_MARK))
        .withColumn("text", text)
        .withColumn("first_line", substring_index("text", "\n", 1))
        .transform(_with_header_layout)
        .select(*_FILE, posexplode(chunks).alias("chunk_no", "chunk"))
        .repartition("file_id", "chunk_no")
        .select(
            *_FILE,
            "chunk_no",
            posexplode(split("chunk", "\n")).alias("position", "line"),
        )
        .select(*_FILE, line_no.alias("line_no"), "line")
    )


def read_folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path``, which may be of any size, as numbered lines.

    Spark reads a large file as multiple input splits. A first pass finds each split's line count
    and each file's header, and a second numbers the lines. The lines are materialized for both
    passes because rereading may split the files differently if the cluster has been resized.
    """
    split_key = ["file_id", "split_start"]
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        *_file_metadata_columns(),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("position"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    lines = materialize(lines)
    file_window = Window.partitionBy("file_id").orderBy("split_start")
    split_offsets = (
        lines.groupBy(*split_key)
        .agg(
            count("*").alias("size"),
            F.max("position").alias("last_position"),
            min_by("line", "position").alias("first_line"),
        )
        .select(
            *split_key,
            (F.sum("size").over(file_window) - col("last_position")).alias("shift"),
            _strip_byte_order_mark(first("first_line").over(file_window)).alias(
                "first_line"
            ),
        )
    )
    line_no = col("position") + col("shift")
    return lines.join(_with_header_layout(split_offsets), split_key).select(
        *_FILE, line_no.alias("line_no"), "line"
    )


def read_folder_stream(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the files that arrive under ``path``, using the archive table's schema."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    files = reader.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(*_file_metadata_columns(), col("value").alias("csv_text"))


def _file_metadata_columns() -> list[Column]:
    """Derive a file's ID and name from its path, and its delivery time from its mtime."""
    return [
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("delivered_at"),
    ]


def _strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def _with_header_layout(files: DataFrame) -> DataFrame:
    # The names are ASCII, so avoid ``lower``, which loads case-mapping tables on every executor.
    lowercase_names = transform(
        "header", lambda name: translate(name, ascii_uppercase, ascii_lowercase)
    )
    positions = [
        array_position(lowercase_names, csv_name).alias(name)
        for name, csv_name in CSV_COLUMN_NAMES.items()
    ]
    header = transform(split_fields(col("first_line")), unquote)
    return files.withColumn("header", header).withColumn("layout", struct(*positions))


def _get_field(index: Column) -> Column:
    """Return the unquoted field at the 0-based ``index``, or null if it is missing or empty."""
    return nullif(unquote(get("fields", index.cast("int"))), lit(""))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into a typed bar.

    A field that fails to parse becomes null and is counted in ``bad_fields``. ``date_text`` holds
    the raw date string.
    """
    passthrough_columns = (*_DELIVERY, "line_no", "line")
    raw_columns = [
        _get_field(col(f"layout.{name}") - 1).alias(f"{name}_text")
        for name in CSV_COLUMN_NAMES
    ]
    parsed_columns = [
        parse(col(f"{name}_text")).alias(name) for name, parse in PARSERS.items()
    ]
    bad_fields_expr = " + ".join(
        f"int({name}_text IS NOT NULL AND {name} IS NULL)" for name in PARSERS
    )
    # Emit the parsed values from a generator to block predicate pushdown. Otherwise Spark would
    # reparse the line for every column reference in a downstream filter.
    return (
        lines.filter("line_no > 1 AND line != ''")
        .withColumn("fields", split_fields(col("line")))
        .select(*passthrough_columns, *raw_columns)
        .select("*", inline(array(struct(*parsed_columns))))
        .selectExpr(
            *passthrough_columns,
            *PARSERS,
            "ticker_text AS ticker",
            f"{bad_fields_expr} AS bad_fields",
            "trade_date_text AS date_text",
        )
    )


def parse_history(lines: DataFrame) -> DataFrame:
    """Parse lines into bars with the raw history schema, materializing them to avoid reparsing.

    ``bar_id`` is assigned in order of delivery time, file name and line number.
    """
    bars = materialize(parse_lines(lines).drop("line", "trade_date", "bad_fields"))
    line_counts = bars.groupBy(*_DELIVERY).agg(F.max("line_no").alias("lines"))
    sort_columns = ["delivered_at", "file_name"]
    total_exprs = {"lines_before": col("lines")}
    file_offsets = with_running_totals(
        line_counts, sort_columns, total_exprs, inclusive=False
    )
    return join_lookup(
        bars, file_offsets.select("file_id", *total_exprs), ["file_id"]
    ).selectExpr(
        "lines_before + line_no AS bar_id",
        "date_text AS trade_date",
        *MEASURE_COLUMNS,
        "ticker",
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, and count its non-null values."""
    value = col("value")
    type_checks = {
        name: bool_and(value.isNull() | matches)
        for name, matches in type_match_conditions(value).items()
    }
    candidate_types = [
        when((count(value) > 0) & matches, name)
        for name, matches in type_checks.items()
    ]
    # Keep the header line, with null fields, so that header-only files are still reported.
    fields = when(col("line_no") > 1, split_fields(col("line")))
    return (
        lines.select("file_id", "header", fields.alias("fields"))
        .select("file_id", "fields", posexplode("header").alias("index", "column_name"))
        .withColumn("value", _get_field(col("index")))
        .groupBy("file_id", (col("index") + 1).alias("column_no"), "column_name")
        .agg(
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
            count(value).alias("filled"),
        )
    )
