"""Shared DataFrame helpers for operator inputs: ids, null text, extra columns and batch sizes."""

import pickle
from itertools import count

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to a few megabytes, unless the session already configures a limit.

    Vectorized code needs about 20 times the memory of its input text. The setting is left on the
    session because results are evaluated lazily, after the operator has returned.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    return df


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object and its class using cloudpickle, as Spark does for closures."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def hint_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that grows with the corpus, regardless of its size.

    Spark would otherwise choose by compressed size, which does not bound the memory of its arrays.
    """
    return df.hint("merge")


def sanitized_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit(""))).alias(name)


def unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that does not already exist in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any columns with the same names.

    The struct is wrapped in a generator so that Spark evaluates it once instead of inlining the
    expression into every filter and projection that uses one of its fields.
    """
    temp_name = unused_column_name(df, "record")
    exploded = df.withColumn(temp_name, F.explode_outer(F.array(struct_col)))
    field_names = exploded.schema[temp_name].dataType.names
    return exploded.withColumns(
        {name: F.col(temp_name)[name] for name in field_names}
    ).drop(temp_name)


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return updated
    return updated.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep one row per key.

    The row with the longest JSON representation is kept, with ties broken lexicographically, so the
    result does not depend on row order. If the ids are already unique, only the ids are shuffled.
    """
    non_null = df.filter(F.col(key).isNotNull())
    key_counts = non_null.groupBy(key).agg(F.count("*").alias("copies"))
    if not key_counts.filter("copies > 1").count():
        return non_null
    row_json = F.to_json(F.struct("*"))
    rank_name = unused_column_name(df, "place")
    window = Window.partitionBy(key).orderBy(F.length(row_json).desc(), row_json)
    ranked = non_null.withColumn(rank_name, F.row_number().over(window))
    return ranked.filter(F.col(rank_name) == 1).drop(rank_name)


def select_unique_documents(documents: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated by id."""
    texts = documents.select(F.col("doc_id").cast("long"), sanitized_text())
    return limit_arrow_batch_size(deduplicate_by_id(texts, "doc_id"))
