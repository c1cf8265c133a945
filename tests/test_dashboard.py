"""Dashboard figures over several runs against the facts of all files at once."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import functions as F
from farebox.plans.dashboard import add_figures


def test_figures_are_worked_out_in_several_tasks(spark, tmp_path):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    add_figures(spark.range(0, 4, 1, 4).select("id", task("id").alias("task")), str(tmp_path / "figures"))
    assert len(list((tmp_path / "figures").glob("part-*"))) == 1
    assert {r.task for r in spark.read.parquet(str(tmp_path / "figures")).collect()} == {0, 1, 2, 3}
