"""Explode rows over ranges of any length, such as one row for each hour that a job spans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_STEPS = 10_000


def explode_steps(
    df: DataFrame, keys: Sequence[str], step_col: str, last_step: Column
) -> DataFrame:
    """Explode each row into one row per ``step_col`` value from 0 to ``last_step`` inclusive.

    A single bad timestamp can produce millions of hours. To avoid skew, each row is first split
    into blocks of steps, which are repartitioned by ``keys`` and block before being exploded.
    """
    return (
        df.withColumn("_last", last_step)
        .withColumn("_first", F.expr(f"explode(sequence(0, _last, {BLOCK_STEPS}))"))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, *keys, "_first")
        .withColumn("_last", F.least("_last", F.col("_first") + (BLOCK_STEPS - 1)))
        .withColumn(step_col, F.explode(F.sequence("_first", "_last")))
        .drop("_first", "_last")
    )
