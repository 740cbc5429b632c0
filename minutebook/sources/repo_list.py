"""Read and validate the list of repositories to collect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.sources.filesystem import FileSystem


def repo_list(
    spark: SparkSession, lines: DataFrame | None = None, named: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct ``repo`` in ``lines`` and ``named``, with its count in ``mentions``.

    Comments (from the first ``#``) and spaces are stripped from each ``line``; other whitespace and
    case are preserved. ``named`` entries are used as is. Raises ``ValueError`` if none remain.
    """
    entries = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(named)).cast("array<string>")).alias("repo")
    )
    if lines is not None:
        cleaned = F.replace(F.substring_index("line", "#", 1), F.lit(" "))
        entries = entries.unionByName(lines.select(cleaned.alias("repo")))
    entries = entries.filter(F.col("repo") != "")
    require_repos(entries)
    return entries.groupBy("repo").agg(F.count("*").alias("mentions"))


def read_repo_list(
    spark: SparkSession, path: str | None = None, named: Sequence[str] = ()
) -> DataFrame:
    """Read a ``repo_list`` from a file with one ``owner/name`` per line. Fails if it is missing."""
    if path is None:
        return repo_list(spark, named=named)
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"no such list of repositories: {path}")
    return repo_list(spark, spark.read.text(path, lineSep="\n").toDF("line"), named)


def require_repos(repos: DataFrame) -> None:
    """Raise ``ValueError`` if ``repos`` is empty, to avoid collecting an empty batch."""
    if repos.isEmpty():
        raise ValueError("no repositories to collect")
