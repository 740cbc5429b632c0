"""Flag slim candidates that likely depend on software missing from the slim runner.

The history has names but no steps, so flags are heuristic: review a flagged job's workflow before
migrating it. When step data is available, ``missing_software`` inspects the steps instead.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.amounts import micros_to_usd
from minutebook.operators.joins import lookup_join
from minutebook.prices import LIST_PRICES, Prices
from minutebook.reports.slim_planning import candidate_savings
from minutebook.schemas import DEFINITION_KEYS, DEFINITION_RUNNER_KEYS

# Software on the standard image but not on the slim image, mapped to its identifying keywords.
MISSING_RUNTIMES = {
    "java": "java jdk jvm maven mvn gradle kotlin ktlint scala sbt checkstyle spotbugs",
    "go": "go golang golangci gofmt goreleaser govulncheck",
    "ruby": "ruby rails rspec rubocop bundler jekyll",
    "dotnet": "dotnet .net csharp c# nuget msbuild",
    "php": "php phpunit phpstan phpcs composer laravel",
    "rust": "rust cargo clippy rustfmt",
    "android": "android ndk apk emulator",
}
MISSING_SOFTWARE = MISSING_RUNTIMES | {
    "browser": "browser browsers chrome chromium firefox msedge webkit selenium webdriver"
    " playwright cypress puppeteer lighthouse e2e",
    "database": "database db postgres postgresql psql mysql mariadb integration",
}

# Tasks that compile or execute the project's own code, and so need its language's runtime.
_CODE_TASKS = "build compile package test tests coverage typecheck fuzz bench benchmark"
# Keywords for software on both images: Node.js, Python (including a bare 3.x version) and Docker.
_PREINSTALLED_KEYWORDS = (
    "node npm pnpm yarn jest javascript typescript python pytest 3. docker"
)


def _tokenize_name(col_name: str) -> Column:
    """Split a name into lowercase tokens, keeping both camelCase words and their parts."""
    split_name = F.regexp_replace(col_name, r"(\p{Ll})(?!Script)(\p{Lu})", "$1 $2")
    combined = F.lower(F.concat_ws(" ", col_name, split_name))
    return F.regexp_extract_all(combined, F.lit(r"\.net\b|c#|e2e|\b3\.|\p{L}+"), 0)


def _matching_keywords(tokens: Column, *keyword_lists: str) -> Column:
    return F.array_intersect(tokens, F.split(F.lit(" ".join(keyword_lists)), " "))


def _contains_keyword(tokens: Column, *keyword_lists: str) -> Column:
    return F.size(_matching_keywords(tokens, *keyword_lists)) > 0


def _detect_software(tokens: Column, software: Mapping[str, str]) -> Column:
    matches = [
        F.when(_contains_keyword(tokens, keywords), name)
        for name, keywords in software.items()
    ]
    return F.array_compact(F.array(*matches))


def flag_slim_blockers(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Return each slim candidate with its ``risk``, software ``needs`` and keyword ``evidence``.

    The risk is ``likely`` if the job's name mentions missing software, or if it builds or tests
    code in a repository whose other jobs mention a missing runtime. It is ``possible`` if only the
    workflow file mentions such software, or if the job builds or tests code in an unknown
    language. Otherwise it is ``none``. Only whole tokens match: ``cargo`` does not match ``go``.
    """
    job_tokens = F.col("job_words")
    tokens = F.concat("job_words", "file_words")
    token_cols = {
        "job_words": _tokenize_name("job_name"),
        "file_words": _tokenize_name("workflow_file"),
    }
    repo_runtimes = (
        jobs.select(*DEFINITION_KEYS)
        .distinct()
        .withColumns(token_cols)
        .select(
            "repo",
            F.explode(_detect_software(tokens, MISSING_RUNTIMES)).alias("runtime"),
        )
        .groupBy("repo")
        .agg(F.array_sort(F.collect_set("runtime")).alias("repo_runtimes"))
    )
    keywords = MISSING_SOFTWARE.values()
    mentions_software = _contains_keyword(tokens, *keywords)
    needs_runtime = _contains_keyword(job_tokens, _CODE_TASKS) & ~_contains_keyword(
        tokens, _PREINSTALLED_KEYWORDS
    )
    risk = (
        F.when(
            _contains_keyword(job_tokens, *keywords)
            | (needs_runtime & F.col("repo_runtimes").isNotNull()),
            "likely",
        )
        .when(mentions_software | needs_runtime, "possible")
        .otherwise("none")
    )
    required_software = F.when(
        mentions_software, _detect_software(tokens, MISSING_SOFTWARE)
    ).when(needs_runtime, F.coalesce("repo_runtimes", F.lit(["runtime"])))
    evidence = F.when(mentions_software, _matching_keywords(tokens, *keywords)).when(
        needs_runtime, _matching_keywords(job_tokens, _CODE_TASKS)
    )
    return (
        lookup_join(candidate_savings(jobs, prices), repo_runtimes, ["repo"], "left")
        .withColumns(token_cols)
        .select(
            *DEFINITION_RUNNER_KEYS,
            micros_to_usd(F.col("saving")).alias("saving_usd"),
            risk.alias("risk"),
            F.concat_ws(",", required_software).alias("needs"),
            F.concat_ws(",", F.array_sort(evidence)).alias("evidence"),
        )
    )
