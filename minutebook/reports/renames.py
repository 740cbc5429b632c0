"""Track workflows and jobs across renames to keep their history linked."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.amounts import nearest_integer, percent_change, micros_to_usd
from minutebook.functions.clock import DAY
from minutebook.functions.nulls import all_not_null
from minutebook.functions.runners import is_linux_job, succeeded
from minutebook.operators.components import connected_components
from minutebook.operators.deduplication import first_per_key
from minutebook.operators.histograms import histogram, median
from minutebook.operators.joins import lookup_join
from minutebook.operators.ordered import max_before, partition_ordered_groups
from minutebook.prices import LIST_PRICES, Prices, with_cost
from minutebook.schemas import DEFINITION_KEYS
from minutebook.workspace import checkpoint

_WORKFLOW_KEYS = ("repo", "workflow_file")

# Matches a runner label that a matrix adds to a job name. The label changes with every migration.
_RUNNER_IN_NAME = r"(?i)\b(?:ubuntu(?:-(?:latest|slim|[0-9.]+))?|slim)\b"
# Tokens keep their symbols, as in c++, c# and 3.12. Plain words contain only letters.
_TOKEN = r"(?:[\p{L}\p{M}\p{N}]++|(?<=\p{N})\.(?=\p{N}))++[+#]*+"
_PLAIN_WORD = r"\A[\p{L}\p{M}]+\z"


def workflow_lineage(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Assign each workflow file to a ``lineage`` and report the cost per file and per lineage.

    A lineage is a connected component of files in one repository, where two files are linked if
    they ever shared a display name. It is named after its lexicographically smallest file name.
    """
    usage = checkpoint(
        with_cost(jobs.filter(all_not_null("workflow_file")), prices)
        .groupBy(F.struct(*_WORKFLOW_KEYS).alias("node"), "repo", "workflow_name")
        .agg(F.sum("cost").alias("cost"))
    )
    # Link each file to the first file with the same display name to avoid generating all pairs.
    name_keys = ("repo", "workflow_name")
    named_workflows = usage.filter(all_not_null("workflow_name"))
    first_nodes = named_workflows.groupBy(*name_keys).agg(F.min("node").alias("first"))
    roots = connected_components(
        lookup_join(named_workflows, first_nodes, name_keys).select("node", "first")
    )

    files = (
        usage.groupBy("node")
        .agg(F.sum("cost").alias("cost"))
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    lineages = files.groupBy("root").agg(
        F.count("*").alias("lineage_files"),
        micros_to_usd(F.sum("cost")).alias("lineage_cost_usd"),
    )
    return lookup_join(files, lineages, ["root"]).select(
        "node.*",
        F.col("root.workflow_file").alias("lineage"),
        "lineage_files",
        micros_to_usd(F.col("cost")).alias("cost_usd"),
        "lineage_cost_usd",
    )


def match_renamed_jobs(
    jobs: DataFrame, max_pause_days: int = 14, max_change: int = 3
) -> DataFrame:
    """Fuzzy-match jobs renamed during a migration to slim, which exact name matching misses.

    Within one workflow file, the old name must have run only on standard Linux, and the new one
    must first appear on slim after the old one's last run. The names must be equal ignoring case,
    punctuation, word order and runner labels (``word_edits`` 0), or differ by one word inserted or
    deleted (1) or substituted (2). Numbers, words with symbols and values in brackets distinguish
    matrix variants, so they keep their order and are never substituted.

    Candidates are ranked by fewest edits, then shortest time gap. Matching is one-to-one, and a
    name whose best candidate is taken falls back to the next. A substitution often indicates a
    different job, so it is matched last and also requires a gap of at most ``max_pause_days`` and
    median durations within a factor of ``max_change``. Metrics cover successful jobs only.
    """
    std_median = F.col("std_median_sec")
    slim_median = F.col("slim_median_sec")
    pause_sec = F.unix_seconds("first_slim_at") - F.unix_seconds("last_std_at")
    is_close_match = F.col("word_edits") < 2
    is_plausible = (
        (pause_sec <= max_pause_days * DAY)
        & (slim_median <= std_median * float(max_change))
        & (std_median <= slim_median * float(max_change))
    )

    def match_one_to_one(candidates: DataFrame) -> DataFrame:
        order_cols = ["word_edits", pause_sec, "std_job_name", "slim_job_name"]
        best_candidates = first_per_key(
            candidates, [*_WORKFLOW_KEYS, "slim_job_name"], order_cols
        )
        return first_per_key(
            best_candidates, [*_WORKFLOW_KEYS, "std_job_name"], order_cols
        )

    names = checkpoint(_name_histories(jobs))
    candidates = checkpoint(_nearest_old_names(names))
    matches = candidates.limit(0)
    while not candidates.filter(is_close_match).isEmpty():
        matches = checkpoint(
            matches.unionByName(match_one_to_one(candidates.filter(is_close_match)))
        )
        matched_names = matches.selectExpr(
            *_WORKFLOW_KEYS, "explode(array(std_job_name, slim_job_name)) job_name"
        )
        candidates = checkpoint(
            _nearest_old_names(
                names.join(matched_names, list(DEFINITION_KEYS), "left_anti")
            )
        )
    matches = matches.unionByName(match_one_to_one(candidates.filter(is_plausible)))
    return matches.withColumn(
        "duration_change_pct", percent_change(std_median, slim_median)
    )


def _name_histories(jobs: DataFrame) -> DataFrame:
    """Return standard stats for names never run on slim and slim stats for those first run on it."""
    keys = (*DEFINITION_KEYS, "is_slim")
    linux_jobs = jobs.filter(
        is_linux_job() & all_not_null(*DEFINITION_KEYS, "run_started_at")
    ).withColumn("duration_sec", F.when(succeeded(), F.col("duration_sec")))
    time_range_aggs = (
        F.min("run_started_at").alias("first_run"),
        F.max("run_started_at").alias("last_run"),
    )
    runner_stats = (
        histogram(linux_jobs, keys, "duration_sec", *time_range_aggs)
        .groupBy(*keys)
        .agg(
            F.min("first_run").alias("first_run"),
            F.max("last_run").alias("last_run"),
            F.sum(F.when(all_not_null("duration_sec"), F.col("n")).otherwise(0)).alias(
                "runs"
            ),
            nearest_integer(median("duration_sec")).alias("median_sec"),
        )
    )
    first_runner_stats = F.min(
        F.struct("first_run", "is_slim", "last_run", "runs", "median_sec")
    )
    return (
        runner_stats.groupBy(*DEFINITION_KEYS)
        .agg(first_runner_stats.alias("side"), F.bool_or("is_slim").alias("ever_slim"))
        .filter(F.col("side.is_slim") == F.col("ever_slim"))
        .select(*DEFINITION_KEYS, "side.*")
    )


def _explode_name_variants(names: DataFrame) -> DataFrame:
    """Explode each name to one row per ``form``, a hashed blocking key built from its tokens.

    The variants are the full token list and every deletion of one non-numeric token. ``gap``
    records what was deleted: ``none``, a plain word of the ``stem``, or a matrix ``value``.
    """
    normalized_name = F.lower(F.regexp_replace("job_name", _RUNNER_IN_NAME, " "))
    stem = F.col("stem")
    plain_words = F.col("free")
    tokens = F.col("tokens")

    def is_plain_word(token: Column) -> Column:
        return token.rlike(_PLAIN_WORD)

    def build_variant(variant_tokens: Column, gap_type: Column) -> Column:
        return F.struct(
            F.array_join(variant_tokens, " ").alias("form"), gap_type.alias("gap")
        )

    def build_deletion_variant(token: Column, index: Column) -> Column:
        gap_type = F.when(index < F.size(plain_words), "stem").otherwise("value")
        remaining_tokens = F.filter(tokens, lambda _, i: i != index)
        return F.when(token.rlike(r"\p{L}"), build_variant(remaining_tokens, gap_type))

    matrix_values = F.regexp_extract_all(
        F.regexp_replace(normalized_name, r"\A[^(\[]*", ""), F.lit(_TOKEN), 0
    )
    deletion_variants = F.array_compact(F.transform(tokens, build_deletion_variant))
    variants = F.array_append(deletion_variants, build_variant(tokens, F.lit("none")))
    stem_text = F.regexp_extract(normalized_name, r"\A[^(\[]*", 0)
    return (
        names.withColumn("stem", F.regexp_extract_all(stem_text, F.lit(_TOKEN), 0))
        .withColumn("free", F.array_sort(F.filter(stem, is_plain_word)))
        .withColumn(
            "tokens",
            F.concat(
                plain_words,
                F.filter(stem, lambda word: ~is_plain_word(word)),
                matrix_values,
            ),
        )
        .select(*names.columns, F.inline(F.array_distinct(variants)))
        .filter(F.col("form").rlike(r"\p{L}"))
        .withColumn("form", F.md5("form"))
    )


def _nearest_old_names(names: DataFrame) -> DataFrame:
    """For each new name and ``form``, find the old name with that form that last ran before it.

    An as-of lookup along each form's timeline avoids a cross join between the old and the new
    names.
    """
    is_old = ~F.col("is_slim")
    gap_types = ("none", "stem", "value")
    event_time = F.when(is_old, F.col("last_run")).otherwise(F.col("first_run"))
    variants = _explode_name_variants(
        names.withColumns({"is_old": is_old, "moment": event_time})
    )

    def build_old_candidate(gap: str) -> Column:
        candidate = F.struct("moment", "job_name", "gap", "runs", "median_sec")
        return F.when(is_old & (F.col("gap") == gap), candidate)

    timeline = partition_ordered_groups(
        variants, [*_WORKFLOW_KEYS, "form"], ["moment", "is_old", "job_name", "gap"]
    ).scan(**{f"old_{gap}": max_before(build_old_candidate(gap)) for gap in gap_types})
    edit_distance = (F.col("gap") != "none").cast("int") + (
        F.col("old.gap") != "none"
    ).cast("int")
    return (
        timeline.rows.filter(~is_old)
        .withColumn(
            "old",
            F.explode(F.array_compact(F.array(*[f"old_{gap}" for gap in gap_types]))),
        )
        .filter(
            (edit_distance < 2)
            | ((F.col("gap") == "stem") & (F.col("old.gap") == "stem"))
        )
        .select(
            *_WORKFLOW_KEYS,
            F.col("old.job_name").alias("std_job_name"),
            F.col("job_name").alias("slim_job_name"),
            edit_distance.alias("word_edits"),
            F.col("old.moment").alias("last_std_at"),
            F.col("moment").alias("first_slim_at"),
            F.col("old.runs").alias("std_runs"),
            F.col("old.median_sec").alias("std_median_sec"),
            F.col("runs").alias("slim_runs"),
            F.col("median_sec").alias("slim_median_sec"),
        )
    )
