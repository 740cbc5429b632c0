"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve their input columns, including extra ones, and update
``n_chars`` whenever ``text`` changes. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from minutebook.llm.byte_pairs import resolve_vocabulary_path
from minutebook.llm.jaccard_join import drop_near_duplicates
from minutebook.llm.language_id import fit_language_model, filter_identified_documents
from minutebook.llm.packing import pack_documents
from minutebook.llm.quality_rules import filter_by_quality
from minutebook.llm.queries import TOKENIZER_FILE
from minutebook.llm.substring_dedup import drop_repeated_passages
from minutebook.llm.token_counts import count_tokens
from minutebook.sources.tables import table_path
from minutebook.workspace import scratch_tables, written


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or has no single identifiable language.

    The model is trained on rows with a ``lang`` label. If there are none, all rows are kept.
    Duplicate rows are not removed.
    """
    model = fit_language_model(docs)
    return filter_identified_documents(docs, model) if model.languages else docs


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop null, short, repetitive or heavily trimmed texts."""
    return filter_by_quality(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest id and one row per non-null id."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every duplicated 35-word span and drop documents that become empty as a result."""
    return drop_repeated_passages(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bin-pack document tokens into training sequences; documents without tokens get no bin."""
    return pack_documents(count_tokens(docs, resolve_vocabulary_path(TOKENIZER_FILE)))


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("jaccard_join", jaccard_join),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an
    executor only requires rerunning that executor's tasks.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *cleaning_stages, (_, packing_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return written(packing_stage(spark, docs, sf_dir))
