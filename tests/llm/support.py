"""Synthetic test data and helpers shared by the corpus tests."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.support.builders import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Tabs\tand\r\nline ends\x0band\x0cmore  spaces ",
    "no\u00a0break\u2003spaces\u0085are\u2028not white\x1cspace here",
    "it's they'll I'VE we'd 'tis !'s ''s 'r 'l",
    "日本語のテキスト 😀😀 e\u0301 İstanbul ẞ \x00 nul",
    "12345 6,78 ½ ٣ #*$%&|<> ...",
    "a <|endoftext|> b<|endoftext|><|endoftext|> <|endof",
    "\n\n  indented \u00a0 \n\n\n",
    "newer \u0558\ua7ce letters\U00010940x",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, n_words: int, vocabulary: int = 50_000) -> str:
    """Return one sentence of words sampled uniformly from a vocabulary of the given size."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words)) + "."


def apply_random_edits(
    text: str, seed: int, n_edits: int, vocabulary: int = 50_000
) -> str:
    """Return ``text`` with ``n_edits`` random word substitutions, deletions or insertions."""
    rng, result = random.Random(seed), words(text)
    for _ in range(n_edits):
        index = rng.randrange(len(result))
        word = f"w{rng.randrange(vocabulary)}"
        result[index : index + 1] = rng.choice([[word], [], [result[index], word]])
    return " ".join(result)


def create_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame through Arrow, so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    return frame(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential document IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), "doc_id long, text string")


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
