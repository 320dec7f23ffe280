"""Helpers for inspecting a job's physical plans and stage metrics."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Operators that compare all pairs of rows or transfer rows from the JVM to Python.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan, before adaptive query execution changes it."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of metrics for the stages run inside the block.

    It is populated on exit with `rows_read` (from files or caches), `rows_shuffled` and `bytes_shuffled`.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def iter_stages_after(stage_id: int) -> Iterator:
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_desc = (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while (
            stages_desc.hasNext() and (stage := stages_desc.next()).stageId() > stage_id
        ):
            yield stage

    baseline_stage_id = next((stage.stageId() for stage in iter_stages_after(-1)), -1)
    yield metrics
    for stage in iter_stages_after(baseline_stage_id):
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )
        metrics.update(bytes_shuffled=stage.shuffleWriteBytes())


def record_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that captures the physical plan of every subsequent `save` and `checkpoint` call."""
    plans: list[str] = []

    def install_spy(
        cls: type, method_name: str, get_df: Callable[[object], DataFrame]
    ) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(physical_plan(get_df(self)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    install_spy(DataFrameWriter, "save", lambda writer: writer._df)
    install_spy(type(spark.range(0)), "checkpoint", lambda df: df)
    return plans
