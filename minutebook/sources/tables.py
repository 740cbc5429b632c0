"""Read and write plain Parquet tables: inputs in a data directory and materialized results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from minutebook import schemas
from minutebook.sources.filesystem import FileSystem

TABLE_SCHEMAS = {
    "job_rows": schemas.JOB_ROWS,
    "run_pages": schemas.PAGES,
    "job_pages": schemas.PAGES,
    "batch_files": schemas.BATCH_FILES,
    "repo_lines": schemas.REPO_LINES,
    "runner_rates": schemas.RUNNER_RATES,
    "job_definitions": schemas.JOB_DEFINITIONS,
    "runner_software": schemas.RUNNER_SOFTWARE,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Fails if the table is missing."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition pages or files for parallel parsing if there are fewer partitions than cores.

    Larger tables are returned unchanged. Predicate pushdown and column pruning still apply.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path``, replacing any existing table, and read them back."""
    fs = FileSystem(rows.sparkSession, path)
    with fs.staging(fs.root.rpartition("/")[0]) as staging:
        rows.write.parquet(f"{staging}/rows")
        fs.publish(f"{staging}/rows", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that lets the optimizer prune dependent plans."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*nulls).filter("false")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Use only for layout decisions."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
