"""Delimited extract files: typed reads, header and file audits.

Two entry points cover the same files: ``read_extract_csv`` lets Spark's CSV
reader parse files where they lie (a glob of ';'-separated files, one header
each), and ``parse_landed_lines`` parses lines already landed as rows of
(file_name, line_no, line, landed_at). Both bind fields by position to the
declared schema, never infer types, and turn unreadable fields into NULL
without dropping the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.functions.parsing import (
    INTEGER_PATTERN,
    computed_once,
    empty_as_null,
    is_exact_date,
    parse_date,
    parse_long,
    split_fields,
    strip_byte_order_mark,
    strip_carriage_return,
)
from epipanel.schema import DATE_FIELD_POSITION, INTEGER_FIELD_POSITIONS, PANEL_COLUMNS, PANEL_FIELDS


def read_extract_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Typed multi-file read of delimited extract files (a path or glob).

    Every file has its own header line, which is skipped; names in it are
    ignored and fields bind by position. Fields are read as text with quoting
    disabled (names keep quotes, blanks and Unicode form), then converted by
    the same strict rules as landed lines, so a malformed field becomes NULL
    and never drops its row.
    """
    raw = spark.read.schema(TEXT_SCHEMA).options(**csv_text_options(sep)).csv(path)
    return typed_from_text(raw)


# Every panel field as text: delimited files are read this way and converted by the strict rules.
TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in PANEL_COLUMNS])


def csv_text_options(sep: str = ";") -> dict[str, str]:
    """CSV options for extract files: one header per file, no quoting, text kept byte for byte."""
    return {"header": "true", "sep": sep, "mode": "PERMISSIVE", "enforceSchema": "true",
            "quote": "\u0000", "escape": "\u0000"}


def typed_from_text(raw: DataFrame) -> DataFrame:
    """Typed panel columns from the 17 text columns (empty is NULL, malformed is NULL)."""
    return raw.select(*[_typed_field(empty_as_null(F.col(n)), t).alias(n) for n, t in PANEL_FIELDS])


def _typed_field(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return parse_long(raw)
    if isinstance(dtype, T.DateType):
        return parse_date(raw)
    return raw


def parse_landed_lines(lines: DataFrame, sep: str = ";", keep: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Typed panel rows from landed lines: one per non-header, non-empty line.

    Line 1 of every file is its header and gives no row. A trailing carriage
    return is dropped; a line then empty gives nothing. Missing fields are
    NULL and extra fields are ignored; strings are kept byte for byte.
    ``keep`` lists landed-line columns to carry along (file_name, line_no,
    landed_at).
    """
    text = strip_carriage_return(F.col("line"))
    data = lines.where(F.col("line_no") > 1).select(text.alias("_text"), *keep).where(F.col("_text") != "")
    split = computed_once(data, _fields=split_fields(F.col("_text"), sep))
    # One expression reads all integer fields: code that spells out each of them grows too long for Java to compile.
    first = INTEGER_FIELD_POSITIONS[0]
    split = computed_once(split, _numbers=F.transform(F.slice("_fields", first, len(INTEGER_FIELD_POSITIONS)), parse_long))
    typed = {name: F.get("_numbers", i - first) if i in INTEGER_FIELD_POSITIONS
             else _typed_field(empty_as_null(F.get("_fields", i - 1)), dtype) for i, (name, dtype) in enumerate(PANEL_FIELDS, 1)}
    # Filters on parsed fields stay above the parsing instead of repeating it for every field they test.
    return computed_once(split, **typed).select(*PANEL_COLUMNS, *keep)


def header_audit(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Per landed file: its header line and field count, to reveal header drift."""
    header = strip_carriage_return(strip_byte_order_mark(F.col("line")))
    per_file = lines.groupBy("file_name").agg(F.max(F.when(F.col("line_no") == 1, header)).alias("header"))
    return per_file.select("file_name", "header",
                           F.size(split_fields(F.col("header"), sep)).cast("int").alias("fields")
                           ).withColumn("fields", F.when(F.col("header").isNotNull(), F.col("fields")))


def file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: arrival time, lines, data rows a typed read yields, and bytes."""
    nonempty = strip_carriage_return(F.col("line")) != ""
    return lines.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("line_no") > 1) & nonempty).alias("data_rows"),
        F.sum(F.octet_length(F.col("line")) + 1).cast("bigint").alias("bytes"),
    )


def check_lines(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Every data line with ``reason``: the first failing check, or NULL for a valid line.

    Checks in order: 'empty', 'field_count' (differs from the file's header),
    'bad_integer' (an integer field that is set but not digits),
    'bad_date' (the date field is not exactly a valid yyyy-mm-dd). Text
    fields are not judged. The original line is kept unchanged.
    """
    header_fields = (lines.where(F.col("line_no") == 1)
                     .groupBy("file_name")
                     .agg(F.max(F.size(split_fields(strip_carriage_return(F.col("line")), sep))).alias("_hdr")))
    # one small row per file, so the lines stay where they are
    data = computed_once(lines.where(F.col("line_no") > 1).join(F.broadcast(header_fields), "file_name", "left"),
                         _text=strip_carriage_return(F.col("line")))
    data = computed_once(data, _fields=split_fields(F.col("_text"), sep))
    text, fields = F.col("_text"), F.col("_fields")
    bad_int = None
    for pos in INTEGER_FIELD_POSITIONS:
        f = F.coalesce(F.get(fields, pos - 1), F.lit(""))
        term = (f != "") & ~f.rlike(INTEGER_PATTERN)
        bad_int = term if bad_int is None else (bad_int | term)
    date_ok = is_exact_date(F.coalesce(F.get(fields, DATE_FIELD_POSITION - 1), F.lit("")))
    reason = (F.when(text == "", F.lit("empty"))
              .when(~F.coalesce(F.size(fields) == F.col("_hdr"), F.lit(False)), F.lit("field_count"))
              .when(bad_int, F.lit("bad_integer"))
              .when(~date_ok, F.lit("bad_date")))
    return computed_once(data, reason=reason).select("file_name", "line_no", "reason", "line", "landed_at")


def quarantine_lines(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Data lines that fail validation, with the first failing check as reason; the line unchanged."""
    return check_lines(lines, sep).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def raw_file_audit(spark: SparkSession, path: str) -> DataFrame:
    """Per raw file of a dataset path or glob: bytes on storage, lines, and data lines after the header.

    Reads the files as text with Spark's file metadata, so the audit runs
    where the files lie and in parallel, instead of a directory listing
    on one machine.
    """
    text = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file_path"),
                                        F.col("_metadata.file_size").alias("file_size"),
                                        F.struct(F.col("_metadata.file_block_start"),
                                                 F.monotonically_increasing_id()).alias("place"))
    return text.groupBy("file_path").agg(
        F.max("file_size").alias("bytes"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value") != "").alias("_nonempty"),
        F.min_by(F.col("value") != "", "place").cast("int").alias("_header"),
    ).select("file_path", "bytes", "lines", (F.col("_nonempty") - F.col("_header")).alias("data_rows"))


def raw_header_audit(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Per raw file: its first line (byte-order mark and carriage return dropped) and field count.

    Only the split that starts each file can hold its first line; within
    that split, rows keep file order, so the smallest row id of the file is
    its header.
    """
    text = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"))
    first = text.where(F.col("block_start") == 0).withColumn("_row", F.monotonically_increasing_id())
    heads = first.groupBy("file_path").agg(F.min_by("value", "_row").alias("header"))
    header = strip_carriage_return(strip_byte_order_mark(F.col("header")))
    return heads.select("file_path", header.alias("header"),
                        F.size(split_fields(header, sep)).cast("int").alias("fields"))
