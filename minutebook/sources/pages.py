"""Read and parse raw CI API responses: JSON pages of workflow runs and their jobs.

A page is a row with ``page_id``, ``repo``, ``fetched_at`` and ``body``. Parsing pages into records
needs no shuffle, so the same functions work for batch and streaming.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from minutebook.functions import runners
from minutebook.functions.clock import parse_timestamp
from minutebook.functions.text import empty_to_null, evaluate_once, last_path_segment
from minutebook.schemas import (
    INT,
    JOB_JSON,
    PAGES,
    RUN_JSON,
    TEXT,
    extend_schema,
    build_schema,
)

RUN_LIST = "workflow_runs"
JOB_LIST = "jobs"

_RECORD_SCHEMAS = {RUN_LIST: RUN_JSON, JOB_LIST: JOB_JSON}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SAVED_PAGES = extend_schema(PAGES, items_before=INT)
_JSON_SPACE = " \t\n\r"
# Matches up to and including the next brace outside a string, in linear time.
_UP_TO_BRACE = r'(?s)(?:[^"{}]++|"(?:[^"\\]++|\\.?)*+"?+)*+[{}]?+'


def read_pages(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read pages from a Parquet table (a ``.parquet`` path) or a directory of saved listings.

    Listings are split into pages on every call; for a long history, run ``import_listings`` once.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(_SAVED_PAGES).parquet(path)
    return pieces_to_pages(split_listings(read_listings(spark, path), list_name))


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``<owner>/<name>/<file_id>.json`` file as one row holding one or more pages."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json")
    file_path = F.col("_metadata.file_path")
    path_pattern = r"/([^/]+/[^/]+)/([0-9]+)\.json\z"
    path_error = F.raise_error(
        F.concat(F.lit("not <owner>/<name>/<file_id>.json: "), file_path)
    )
    file_id = F.regexp_extract(file_path, path_pattern, 2).try_cast("bigint")
    return reader.text(folder, wholetext=True).select(
        F.coalesce(file_id, path_error).alias("file_id"),
        F.regexp_extract(file_path, path_pattern, 1).alias("repo"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("content"),
    )


def split_listings(files: DataFrame, list_name: str) -> DataFrame:
    """Split each file's ``content`` into top-level JSON objects, numbered by ``piece_no``.

    Everything from the first malformed or truncated object onward becomes one final piece with
    ``state`` set to ``unreadable``. Objects without the list get ``no_list``; all others get
    ``page`` and a count in ``records``. Whitespace-only files produce no rows.
    Each window partition holds a single file, which already fit in one input row.
    """
    file_keys = ("repo", "file_id")
    token, piece_no = F.col("part"), F.col("piece_no")

    def concat_ordered(order_by: str, value: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(order_by, value)))[value], ""
        )

    window = Window.partitionBy(*file_keys).orderBy("place")
    depth_change = token.endswith("{").cast("int") - token.endswith("}").cast("int")
    tokens = F.posexplode(F.regexp_extract_all("content", F.lit(_UP_TO_BRACE), 0))
    candidates = (
        files.select(*file_keys, "fetched_at", tokens.alias("place", "part"))
        .withColumn("depth_before", F.sum(depth_change).over(window) - depth_change)
        .withColumn(
            "piece_no", F.count_if(F.col("depth_before") == 0).over(window).cast("int")
        )
        .groupBy(*file_keys, "fetched_at", "piece_no")
        .agg(concat_ordered("place", "part").alias("body"))
    )
    page = F.col("page")
    first_bad = F.min(F.when(page.isNull(), piece_no)).over(
        Window.partitionBy(*file_keys)
    )
    state = F.when(piece_no >= first_bad, "unreadable").when(
        page[list_name].isNull(), "no_list"
    )
    return (
        parse_pages(candidates, list_name)
        .select(
            *file_keys,
            "fetched_at",
            F.least(piece_no, first_bad).alias("piece_no"),
            state.otherwise("page").alias("state"),
            F.when(state.isNull(), F.array_size(page[list_name])).alias("records"),
            piece_no.alias("place"),
            "body",
        )
        .groupBy(*file_keys, "fetched_at", "piece_no", "state", "records")
        .agg(F.ltrim(concat_ordered("place", "body"), F.lit(_JSON_SPACE)).alias("body"))
        .filter(F.col("body") != "")
    )


def pieces_to_pages(pieces: DataFrame) -> DataFrame:
    """Convert pieces to pages. Pages of a file share its ID and are ordered by ``items_before``."""
    running_total = F.sum("records").over(
        Window.partitionBy("repo", "file_id").orderBy("piece_no")
    )
    items_before = (running_total - F.col("records")).cast("int")
    return pieces.withColumns(
        {"page_id": F.col("file_id"), "items_before": items_before}
    ).select(*_SAVED_PAGES.names)


def parse_pages(pages: DataFrame, list_name: str) -> DataFrame:
    """Add ``page``: the parsed body, or null unless it is exactly one complete JSON object.

    By default, Spark partially parses truncated documents and ignores trailing text. To detect
    both, the body is parsed as the first element of an array and accepted only if the second
    element is the appended sentinel. The sentinel is a hash of the body, so the body itself
    cannot contain it.
    """
    page_schema = build_schema(total_count=INT, message=TEXT, end_of_page=TEXT).add(
        list_name, ArrayType(_RECORD_SCHEMAS[list_name])
    )
    digest = F.xxhash64("body").cast("string")
    elements = F.col("page")
    wrapped_json = F.concat(
        F.lit("["), "body", F.lit(',{"end_of_page":"'), digest, F.lit('"}]')
    )
    is_complete = (F.size(elements) == 2) & (
        F.get(elements, 1)["end_of_page"] == digest
    )
    return pages.withColumn(
        "page",
        evaluate_once(F.from_json(wrapped_json, ArrayType(page_schema), _STRICT_JSON)),
    ).withColumn("page", F.when(is_complete, F.get(elements, 0)))


def _explode_items(pages: DataFrame, list_name: str) -> DataFrame:
    first_no_expr = (
        "1 + nvl(items_before, 0)" if "items_before" in pages.columns else "1"
    )
    return (
        parse_pages(pages, list_name)
        .selectExpr("page_id", "repo", "page.*", f"{first_no_expr} AS first_no")
        .select("*", F.posexplode(list_name).alias("item_no", "item"))
        .withColumn("item_no", F.col("first_no") + F.col("item_no"))
    )


def _item_text(field: str) -> Column:
    return empty_to_null(F.col(f"item.{field}"))


def run_records(run_pages: DataFrame) -> DataFrame:
    """Extract one typed row per run record, keeping duplicates and skipping malformed pages.

    ``repo`` is the requested repository, regardless of the response body, and ``private`` is its
    visibility at fetch time.
    """
    return _explode_items(run_pages, RUN_LIST).select(
        "page_id",
        "item_no",
        "repo",
        F.col("item.id").alias("run_id"),
        "item.run_number",
        _item_text("name").alias("workflow_name"),
        last_path_segment(F.col("item.path")).alias("workflow_file"),
        _item_text("event").alias("event"),
        _item_text("head_branch").alias("branch"),
        _item_text("status").alias("status"),
        _item_text("conclusion").alias("conclusion"),
        parse_timestamp(F.col("item.created_at")).alias("created_at"),
        parse_timestamp(F.col("item.run_started_at")).alias("run_started_at"),
        "item.repository.private",
    )


def job_records(job_pages: DataFrame) -> DataFrame:
    """Extract one typed row per job record, keeping duplicates and skipping malformed pages.

    ``total_count`` is the number of jobs the API reported for the record's listing.
    """
    started_at = parse_timestamp(F.col("item.started_at"))
    completed_at = parse_timestamp(F.col("item.completed_at"))
    return _explode_items(job_pages, JOB_LIST).select(
        "page_id",
        "item_no",
        "repo",
        "item.run_id",
        F.col("item.id").alias("job_id"),
        _item_text("name").alias("job_name"),
        runners.runner_label(F.col("item.labels")).alias("runner_label"),
        runners.runner_os(F.col("item.labels")).alias("runner_os"),
        _item_text("runner_group_name").alias("runner_group"),
        _item_text("status").alias("status"),
        _item_text("conclusion").alias("conclusion"),
        started_at.alias("job_started_at"),
        completed_at.alias("job_completed_at"),
        runners.duration_sec(started_at, completed_at).alias("duration_sec"),
        "total_count",
    )
