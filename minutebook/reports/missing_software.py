"""Parse job steps to find commands that are unavailable on the slim runner."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.amounts import micros_to_usd
from minutebook.operators.deduplication import first_per_key
from minutebook.operators.joins import lookup_join, salted_lookup_join
from minutebook.prices import LIST_PRICES, Prices
from minutebook.reports.slim_planning import candidate_savings
from minutebook.schemas import DEFINITION_KEYS, DEFINITION_RUNNER_KEYS

# Shell parsing patterns: text to ignore, command separators, and prefixes before a command name.
_ESCAPE_QUOTE_OR_COMMENT = (
    r"""(?s)\\\r?.|'[^']*+'|"(?:[^"\\]++|\\.)*+"|(?<![^\s;&|])#[^\n]*+"""
)
_SEPARATOR = r"\n;&|()`"
_PREFIX = (
    rf"\w+=[^\s{_SEPARATOR}]*+|-[^\s{_SEPARATOR}]*+"
    r"|sudo|env|time|exec|nohup|xargs|xvfb-run|if|then|elif|else|while|until|do|!|\{"
)
_COMMAND = rf"(?:\A|[{_SEPARATOR}])[ \t]*+(?:(?:{_PREFIX})[ \t]++)*+([^\s{_SEPARATOR}<>=]++)(?!=)"


def extract_commands(script: Column) -> Column:
    """Extract the distinct command names from a shell script, without their directory paths.

    Comments, quoted text and arguments are ignored.
    """
    cleaned_script = F.regexp_replace(script, _ESCAPE_QUOTE_OR_COMMENT, " ")
    command_paths = F.regexp_extract_all(cleaned_script, F.lit(_COMMAND), 1)
    return F.array_distinct(
        F.transform(command_paths, lambda path: F.substring_index(path, "/", -1))
    )


def slim_missing_software(
    jobs: DataFrame,
    definitions: DataFrame,
    software: DataFrame,
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """List each slim candidate with the commands in its latest definition that are missing on slim.

    A command is missing if ``software`` marks it as unavailable on slim and no earlier step uses
    its installer. The ``verdict`` is ``ready`` if none are missing, ``add_installer`` if the steps
    in ``installers`` would provide them all, ``blocked`` if any has no installer, and ``unknown``
    if the job has no recorded steps.
    """
    latest_first = [F.desc("changed_at"), F.desc("definition_id")]
    step, command = F.col("step"), F.col("command")
    actions = F.transform(
        "steps", lambda job_step: F.substring_index(job_step["uses"], "@", 1)
    )
    step_commands = (
        first_per_key(definitions, DEFINITION_KEYS, latest_first)
        .select(
            *DEFINITION_KEYS,
            "definition_id",
            actions.alias("uses"),
            F.posexplode_outer("steps").alias("steps_before", "step"),
        )
        .withColumn("command", F.explode_outer(extract_commands(step["run"])))
    )
    unavailable_software = software.filter("NOT on_slim").select(
        "command", "software", "installer"
    )
    is_installed = F.array_position("uses", F.col("installer")).between(
        1, F.col("steps_before")
    )
    is_missing = F.col("software").isNotNull() & ~is_installed.eqNullSafe(True)

    def concat_missing(column: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.collect_set(F.when(is_missing, column))))

    verdict = (
        F.when(F.every(F.col("uses").isNull()), "unknown")
        .when(F.some(is_missing & F.col("installer").isNull()), "blocked")
        .when(F.some(is_missing), "add_installer")
        .otherwise("ready")
    )
    requirements = (
        salted_lookup_join(
            step_commands, unavailable_software, ["command"], "definition_id", "left"
        )
        .groupBy(*DEFINITION_KEYS)
        .agg(
            verdict.alias("verdict"),
            concat_missing(F.col("software")).alias("software"),
            concat_missing(command).alias("commands"),
            concat_missing(F.col("installer")).alias("installers"),
        )
    )
    candidates = candidate_savings(jobs, prices).select(
        *DEFINITION_RUNNER_KEYS, micros_to_usd(F.col("saving")).alias("saving_usd")
    )
    defaults = {"verdict": "unknown", "software": "", "commands": "", "installers": ""}
    return lookup_join(candidates, requirements, DEFINITION_KEYS, "left").fillna(
        defaults
    )
