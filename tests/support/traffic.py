"""Collect Spark shuffle and scan metrics for a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _stage_metrics(spark: SparkSession) -> Iterator:
    """Yield stage metrics from the application's status store, newest first."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        jvm_context.statusStore()
        .stageList(None, False, False, empty_quantiles, None)
        .iterator()
    )
    while stages.hasNext():
        yield stages.next()


@contextmanager
def shuffle_traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter filled on exit with shuffle write ``bytes`` and ``rows``, and rows ``scanned``."""
    metrics = Counter()
    baseline_stage_id = next((stage.stageId() for stage in _stage_metrics(spark)), -1)
    yield metrics
    for stage in _stage_metrics(spark):
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.update(
            bytes=stage.shuffleWriteBytes(), rows=stage.shuffleWriteRecords()
        )
        metrics.update(scanned=stage.inputRecords())
