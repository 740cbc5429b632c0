"""Entry points that run each operator with default settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding). Vocabularies are loaded from ``TOKENIZER_DIR``.
Large outputs are returned as digests; call the operators directly for the full text and tokens.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.llm import bpe_codec, neighbours, warc
from minutebook.llm.byte_pairs import resolve_vocabulary_path
from minutebook.llm.html_extraction import extract_main_text
from minutebook.llm.jaccard_join import find_near_duplicate_groups
from minutebook.llm.language_id import fit_language_model, identify_languages
from minutebook.llm.packing import pack_documents
from minutebook.llm.quality_rules import evaluate_quality
from minutebook.llm.substring_dedup import remove_repeated_spans
from minutebook.llm.token_counts import count_tokens
from minutebook.sources.tables import table_path
from minutebook.workspace import new_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = _read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of 512 to 8,192 tokens and return their placements."""
    return pack_documents(token_counts(spark, data_dir))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = extract_main_text(_read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 1,024-token context."""
    counts_df = count_tokens(
        _read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(TOKENIZER_FILE),
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks_file = resolve_vocabulary_path(RANKS_FILE)
    encoded_df = bpe_codec.encode(_read_table(spark, data_dir, "documents"), ranks_file)
    return bpe_codec.decode(encoded_df, ranks_file).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a 75% Jaccard threshold."""
    return find_near_duplicate_groups(_read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    documents = _read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and removed line counts per rule."""
    return evaluate_quality(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept"),
        *(
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
            "lost_chars",
        ),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page in a new folder under ``spark.checkpoint.dir``, and index the archives."""
    output_dir = new_folder(spark, "warc")
    warc.write_warc(_read_table(spark, data_dir, "pages"), output_dir)
    index_df = warc.build_payload_index(warc.read_warc(spark, output_dir))
    return index_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word spans, and hash the remaining text."""
    deduplicated_df = remove_repeated_spans(_read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    kept_sha256 = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", kept_sha256)
