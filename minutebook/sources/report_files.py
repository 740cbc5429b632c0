"""Export full results as CSV or Markdown that can be read without Spark.

Each export is a directory of part files whose names sort in row order. Small results have one file.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from minutebook.markdown import format_header_lines, format_table_lines
from minutebook.sources.batches import csv_writer, read_csv_with_schema

ROW_ORDER = ("_part", "_place_in_part")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new directory, preserving row order. Nulls become empty fields."""
    csv_writer(df).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` and add the ``ROW_ORDER`` columns."""
    file_col, pos_col = ROW_ORDER
    order_cols = {
        file_col: F.col("_metadata.file_name"),
        pos_col: F.monotonically_increasing_id(),
    }
    return read_csv_with_schema(spark, [path], schema).withColumns(order_cols)


def write_markdown(df: DataFrame, title: str, path: str) -> None:
    """Write a ``read_csv`` result to a new directory as a titled Markdown table, a line per row."""
    file_col, pos_col = ROW_ORDER
    header_lines = [
        f"## {title}",
        "",
        *format_header_lines(df.drop(*ROW_ORDER).columns),
    ]
    numbered = F.posexplode(F.lit(header_lines)).alias(pos_col, "line")
    header = df.sparkSession.range(1, numPartitions=1).select(
        F.lit("").alias(file_col), numbered
    )
    lines = header.unionByName(format_table_lines(df, keep=ROW_ORDER))
    lines.orderBy(*ROW_ORDER).select("line").write.text(path)
