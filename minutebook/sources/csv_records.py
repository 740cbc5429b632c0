"""Parse CSV files with differing headers into rows of ``header`` and ``fields``.

Spark's CSV reader binds columns by position for all files in a scan, so a reordered file would
silently swap values. Here every record carries its own file's header, so any number of layouts
can be loaded in one pass. The dialect uses comma delimiters, doubled quotes, multiline quoted
fields, no backslash escapes, and LF or CRLF line endings. Blank lines are skipped. An unterminated
quote turns the rest of its file into one malformed record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minutebook.functions.text import empty_to_null, evaluate_once
from minutebook.operators.joins import lookup_join
from minutebook.operators.ordered import (
    max_before,
    partition_ordered_groups,
    count_before,
    sum_before,
)
from minutebook.schemas import FLAT_COLUMNS
from minutebook.workspace import written

# Files up to this size are read by one task. Larger files are split into lines and read in parallel.
WHOLE_FILE_BYTES = 64 * 1024 * 1024
_LINES_PER_CHUNK = 20_000
_BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers avoid backtracking: matching takes linear time and constant stack space.
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))++'
_UNTIL_DELIMITER = r'(?:[^",]++|"[^"]*+"?+)*+'
_COMMA_AND_FIELD = (
    rf',"?+((?<=")(?:[^"]++|"")*+|{_UNTIL_DELIMITER})"?+{_UNTIL_DELIMITER}'
)
_NON_DELIMITER_TEXT = r'(?:[^",]++|"[^"]*+"?+)++'


def _count_quotes(text: Column | str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))


def _has_balanced_quotes(record: Column | str) -> Column:
    return _count_quotes(record) % 2 == 0


def _split_fields(record: Column | str) -> Column:
    """Split a record into fields and strip their outer quotes.

    Inner quotes stay doubled. A record with an unterminated quote yields an empty array.
    """
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_COMMA_AND_FIELD), 1
    )
    return F.when(~_has_balanced_quotes(record), F.array()).otherwise(fields)


def _unescape_quotes(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))


def _quote_field(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def _with_header(files: DataFrame, header_record: Column | str) -> DataFrame:
    """Add ``header`` names and ``places``, the 18 columns' indexes in the header, once per file."""

    def column_index(name: Column) -> Column:
        return F.array_position("header", name).cast("int") - 1

    parsed = files.withColumn(
        "header", F.transform(_split_fields(header_record), _unescape_quotes)
    )
    return parsed.withColumn(
        "places", F.transform(F.lit(list(FLAT_COLUMNS)), column_index)
    )


def split_files(files: DataFrame, verbatim: bool = False) -> DataFrame:
    """Explode each file's ``content`` into one row per data record.

    ``header`` holds the column names from the first record, and ``place`` increases in file order.
    A file with no data records keeps one row with null ``fields``, so it can still be audited.

    With ``verbatim``, return each raw ``record`` instead of its fields, ready to be rewritten.
    A record with an unterminated quote would corrupt the records after it in the output, so each
    of its lines becomes a separate record with one quoted field.
    """
    records = F.col("records")
    record = F.col("record")
    with_records = files.withColumn(
        "records", F.regexp_extract_all("content", F.lit(_RECORD), 0)
    )
    exploded = F.posexplode_outer(F.slice(records, 2, F.array_size(records))).alias(
        "place", "record"
    )
    rows = (
        _with_header(with_records, F.get(records, 0))
        .select("*", exploded)
        .drop("content", "records")
    )
    if not verbatim:
        return _with_fields(rows)
    quoted_lines = F.transform(F.array_remove(F.split(record, "\n"), ""), _quote_field)
    output_records = F.when(_has_balanced_quotes(record), F.array(record)).otherwise(
        quoted_lines
    )
    return rows.withColumn("record", F.explode_outer(output_records))


def _with_fields(records: DataFrame) -> DataFrame:
    return records.withColumn("fields", evaluate_once(_split_fields("record"))).drop(
        "record"
    )


def scan_files(
    spark: SparkSession,
    paths: list[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    verbatim: bool = False,
) -> DataFrame:
    """Read files or directories of part files as ``split_files`` records; ``file_id`` is the path.

    A leading byte-order mark (BOM) is skipped. ``whole_file_bytes`` doesn't affect the records.
    """
    file_id = F.col("_metadata.file_path").alias("file_id")
    text = F.col("value")
    is_small = F.col("_metadata.file_size") <= whole_file_bytes
    small_files = spark.read.text(paths, wholetext=True).filter(is_small)
    without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    records = split_files(
        small_files.select(file_id, without_bom.alias("content")), verbatim
    )

    # The line reader skips the BOM automatically.
    large_file_lines = spark.read.text(paths, lineSep="\n").filter(~is_small)
    if large_file_lines.isEmpty():
        return records
    lines = large_file_lines.select(
        file_id,
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place_in_block"),
        text.alias("line"),
    )
    joined = _join_headers(_assemble_records(_assign_lines_to_records(lines), verbatim))
    return records.unionByName(joined if verbatim else _with_fields(joined))


def _assign_lines_to_records(lines: DataFrame) -> DataFrame:
    """Tag each line with its record's ``place`` and counts of ``quotes`` and unquoted ``commas``.

    A line starts a record if an even number of quotes precedes it in its file.
    """
    line = F.col("line")
    starts_record = F.col("before") % 2 == 0
    ends_record = (F.col("before") + F.col("quotes")) % 2 == 0
    start_line_no = F.when(starts_record, F.col("line_no"))
    parsable_line = F.when(starts_record, line).otherwise(F.concat(F.lit('"'), line))
    with_quote_counts = lines.withColumn("quotes", _count_quotes(line))
    return written(
        partition_ordered_groups(
            with_quote_counts, ["file_id"], ["block", "place_in_block"]
        )
        .scan(line_no=count_before(), before=sum_before("quotes"))
        .scan(opened_at=max_before(start_line_no))
        .rows.filter(~(starts_record & line.isin("", "\r")))
        .select(
            "file_id",
            F.coalesce(start_line_no, "opened_at").alias("place"),
            "line_no",
            F.when(ends_record, F.regexp_replace(line, r"\r\z", ""))
            .otherwise(line)
            .alias("line"),
            "quotes",
            F.length(F.regexp_replace(parsable_line, _NON_DELIMITER_TEXT, "")).alias(
                "commas"
            ),
            (starts_record & ends_record).alias("is_alone"),
        )
    )


def _assemble_records(lines: DataFrame, verbatim: bool) -> DataFrame:
    """Assemble lines into rows of ``file_id``, ``place`` and ``record`` text.

    One unmatched quote can make a record span millions of lines. Multiline records are therefore
    only collected once their per-line counts show balanced quotes and the same field count as the
    header. Invalid records are replaced with a lone quote character, which parses as malformed.
    """
    keys = ("file_id", "place")
    record_stats = lines.groupBy(*keys, "is_alone").agg(
        F.sum("commas").alias("commas"), (F.sum("quotes") % 2 == 0).alias("closes")
    )
    has_valid_field_count = (
        F.lit(True) if verbatim else F.col("commas") == F.col("first.commas")
    )
    multiline_records = written(
        lookup_join(*_prepare_header_join(record_stats, "commas"))
        .filter("NOT is_alone")
        .withColumn("is_wanted", F.col("closes") & has_valid_field_count)
        .selectExpr(*keys, "is_wanted", "first.place AS top")
    )
    record_lines = lookup_join(lines.filter("NOT is_alone"), multiline_records, keys)
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    assembled = (
        record_lines.filter("is_wanted").groupBy(*keys).agg(text.alias("record"))
    )
    if verbatim:
        malformed_lines = record_lines.filter(
            "NOT is_wanted AND place > top AND line != ''"
        )
        malformed = malformed_lines.select(*keys, _quote_field(F.col("line")))
    else:
        malformed = multiline_records.filter("NOT is_wanted").select(*keys, F.lit('"'))
    return assembled.union(malformed).union(
        lines.filter("is_alone").select(*keys, "line")
    )


def _prepare_header_join(
    records: DataFrame, name: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides and the keys of a join that adds each file's header record as ``first``.

    Joining on ``file_id`` alone would be skewed, so the join key is salted with a chunk number.
    """
    join_keys = ["file_id", "chunk"]
    chunked = records.withColumn("chunk", F.floor(F.col("place") / _LINES_PER_CHUNK))
    headers = (
        chunked.groupBy(*join_keys)
        .agg(F.min(F.struct("place", name)).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("file_id")))
    )
    return chunked, headers, join_keys


def _join_headers(records: DataFrame) -> DataFrame:
    chunked, headers, join_keys = _prepare_header_join(records, "record")
    data_record = F.when(F.col("place") > F.col("first.place"), F.col("record"))
    return lookup_join(
        chunked, _with_header(headers, "first.record"), join_keys
    ).select("file_id", "header", "places", "place", data_record.alias("record"))


def is_well_formed() -> Column:
    """Return whether a record's field count matches its header's; null for header-only files."""
    return F.array_size("fields") == F.array_size("header")


def select_by_name(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the 18 string columns from well-formed records, matching by exact header name.

    Unknown columns are ignored and missing columns are null.
    """
    fields = F.transform("places", lambda index: F.get("fields", index))
    return _select_text_columns(records.filter(is_well_formed()), fields, keep)


def select_by_position(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select string columns by position from records with exactly 18 fields, ignoring headers."""
    valid_records = records.filter(F.array_size("fields") == len(FLAT_COLUMNS))
    return _select_text_columns(valid_records, F.col("fields"), keep)


def _select_text_columns(
    records: DataFrame, fields: Column, keep: Sequence[str]
) -> DataFrame:
    values = F.transform(fields, lambda field: empty_to_null(_unescape_quotes(field)))
    columns = [f"cells[{index}] AS {name}" for index, name in enumerate(FLAT_COLUMNS)]
    return records.select(*keep, evaluate_once(values).alias("cells")).selectExpr(
        *keep, *columns
    )
