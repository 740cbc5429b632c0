"""Strict string parsing and pattern matching helpers."""

import fnmatch
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Other strings, even whitespace-only ones, are unchanged."""
    return F.when(text != "", text)


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse ASCII digits with an optional minus sign as ``data_type``.

    Returns null for any other format and on overflow. A plain cast would also accept a plus sign
    and surrounding whitespace.
    """
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))


def repo_owner(repo: Column) -> Column:
    """Extract the owner from an ``owner/name`` repository name."""
    return F.substring_index(repo, "/", 1)


def last_path_segment(path: Column) -> Column:
    """Return the segment after the last slash, or the whole path if it has none; null if empty."""
    return empty_to_null(F.substring_index(path, "/", -1))


def matches_like(text: Column, pattern: str) -> Column:
    """Match a case-sensitive SQL ``LIKE`` pattern in which only ``%`` and ``_`` are special."""
    return text.like(pattern.replace("\\", "\\\\"))


def matches_glob(text: Column, glob: str) -> Column:
    """Match the entire string against a case-sensitive shell glob (``*``, ``?``, ``[a-z]``).

    The glob's literal prefix is checked separately to allow predicate pushdown.
    """
    literal_prefix = re.split(r"[*?\[]", glob)[0]
    if literal_prefix == glob:
        return text == glob
    return text.startswith(literal_prefix) & text.rlike(
        rf"\A{fnmatch.translate(glob)}\z"
    )


def evaluate_once(value: Column) -> Column:
    """Return ``value`` unchanged, evaluated only once per row regardless of downstream use.

    Catalyst inlines a column's expression into every filter on that column, which repeats
    expensive work such as document parsing. Filters cannot be pushed down through a generator.
    """
    return F.explode(F.array(value))
