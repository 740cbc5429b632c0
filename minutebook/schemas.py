"""Explicit schemas for all data the library reads and writes. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIME = TimestampType()


def build_schema(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(base: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``base`` with the given fields appended."""
    return StructType(base.fields + build_schema(**fields).fields)


# A job denormalised with its run's fields: the columns of a CSV batch, in file order.
FLAT_JOB = build_schema(
    repo=TEXT,
    workflow_name=TEXT,
    workflow_file=TEXT,
    run_id=BIGINT,
    run_number=INT,
    event=TEXT,
    branch=TEXT,
    run_started_at=TIME,
    job_id=BIGINT,
    job_name=TEXT,
    runner_label=TEXT,
    runner_os=TEXT,
    runner_group=TEXT,
    status=TEXT,
    conclusion=TEXT,
    job_started_at=TIME,
    job_completed_at=TIME,
    duration_sec=INT,
)
FLAT_COLUMNS = tuple(FLAT_JOB.names)
FLAT_JOB_TEXT = build_schema(**dict.fromkeys(FLAT_COLUMNS, TEXT))

JOBS = extend_schema(FLAT_JOB, billed_min=INT, os_category=TEXT, is_slim=BOOLEAN)

# A run keeps its id across retries, and each attempt has its own start time. A definition is a
# job as declared in a workflow file, which is executed by every run of that workflow.
RUN_KEYS = ("repo", "run_id")
ATTEMPT_KEYS = ("repo", "run_id", "run_started_at")
DEFINITION_KEYS = ("repo", "workflow_file", "job_name")
DEFINITION_RUNNER_KEYS = (*DEFINITION_KEYS, "runner_label")

# Input table schemas.
JOB_ROWS = extend_schema(FLAT_JOB_TEXT, batch=TEXT, fetched_at=TIME)
PAGES = build_schema(page_id=BIGINT, repo=TEXT, fetched_at=TIME, body=TEXT)
BATCH_FILES = build_schema(
    file_id=BIGINT, outdir=TEXT, batch=TEXT, file_name=TEXT, content=TEXT
)
REPO_LINES = build_schema(line=TEXT)
RUNNER_RATES = build_schema(
    rate_id=BIGINT,
    os_category=TEXT,
    runner_type=TEXT,
    valid_from=DateType(),
    cost_per_min=DecimalType(10, 6),
)
JOB_DEFINITIONS = build_schema(
    definition_id=BIGINT,
    repo=TEXT,
    workflow_file=TEXT,
    job_name=TEXT,
    changed_at=TIME,
    steps=ArrayType(build_schema(name=TEXT, uses=TEXT, run=TEXT)),
)
RUNNER_SOFTWARE = build_schema(
    command=TEXT, software=TEXT, on_slim=BOOLEAN, installer=TEXT
)

# The fields of the CI service's JSON records that the library uses.
RUN_JSON = build_schema(
    id=BIGINT,
    name=TEXT,
    head_branch=TEXT,
    path=TEXT,
    run_number=INT,
    event=TEXT,
    status=TEXT,
    conclusion=TEXT,
    created_at=TEXT,
    run_started_at=TEXT,
    repository=build_schema(private=BOOLEAN),
)
JOB_JSON = build_schema(
    id=BIGINT,
    run_id=BIGINT,
    status=TEXT,
    conclusion=TEXT,
    started_at=TEXT,
    completed_at=TEXT,
    name=TEXT,
    labels=ArrayType(TEXT),
    runner_group_name=TEXT,
)
