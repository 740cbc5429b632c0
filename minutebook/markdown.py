"""Formatting results as Markdown tables, ready to paste into an issue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_header_lines(column_names: Sequence[str]) -> list[str]:
    """Return the header and separator lines of a Markdown table."""
    cells = [
        "<br>".join(name.replace("|", r"\|").splitlines()) for name in column_names
    ]
    return [f"| {' | '.join(line)} |" for line in (cells, ["---"] * len(cells))]


def format_table_lines(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Format each row as a Markdown ``line``; trailing ``keep`` columns pass through unrendered."""

    def format_cell(name: str) -> Column:
        escaped = F.regexp_replace(F.col(name).cast("string"), r"[\\|]", r"\\$0")
        return F.coalesce(F.regexp_replace(escaped, r"\R", "<br>"), F.lit("NULL"))

    aliases = [f"c{i}" for i in range(len(df.columns) - len(keep))]
    line = F.concat(
        F.lit("| "), F.concat_ws(" | ", *map(format_cell, aliases)), F.lit(" |")
    )
    return df.toDF(*aliases, *keep).select(*keep, line.alias("line"))


def as_markdown(df: DataFrame, max_rows: int = 50) -> str:
    """Render the first ``max_rows`` rows as a Markdown table, with a note if it is truncated."""
    row_lines = [row["line"] for row in format_table_lines(df).take(max_rows + 1)]
    lines = format_header_lines(df.columns) + row_lines[:max_rows]
    if len(row_lines) > max_rows:
        lines += ["", f"Only the first {max_rows} rows are shown."]
    return "\n".join(lines)
