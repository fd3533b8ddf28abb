"""Simple, fully distributed predictive reports over finished tasks.

Both models are grouped statistics learned with one aggregation each:
medians of days-to-finish and smoothed late rates per department and
priority, backed off to the department and to all tasks where a group is
small.  Only columns known when a task is created are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import days_between, is_finished

MIN_GROUP = 20
PRIOR_WEIGHT = 20.0


def _held_out() -> F.Column:
    return F.pmod(F.col("id"), F.lit(5)) == 0


def completion_time_model(tasks: DataFrame) -> DataFrame:
    """Predicted days from creation to finish for open and held-out tasks:
    the training median of the task's (department, priority) group when it
    has at least MIN_GROUP tasks, else of its department, else of all."""
    finished = tasks.where(is_finished(F.col("status"))).withColumn(
        "days", days_between(F.col("created_at"), F.col("updated_at")))
    train = finished.where(~_held_out())
    med = F.percentile_approx("days", 0.5, 10000)
    by_group = (train.groupBy("department_id", "priority").agg(med.alias("g_med"), F.count(F.lit(1)).alias("g_n"))
                .where(F.col("g_n") >= MIN_GROUP))
    by_dept = train.groupBy("department_id").agg(med.alias("d_med"))
    overall = train.agg(med.alias("all_med"))
    targets = (finished.where(_held_out()).select("id", "department_id", "priority")
               .unionByName(tasks.where(~is_finished(F.col("status"))).select("id", "department_id", "priority")))
    pred = (targets.join(by_group, ["department_id", "priority"], "left").join(by_dept, "department_id", "left")
            .crossJoin(F.broadcast(overall)))
    value = F.greatest(F.coalesce("g_med", "d_med", "all_med"), F.lit(0.0))
    return pred.select(F.col("id").alias("task_id"), value.cast("double").alias("predicted_days"))


def overdue_risk_model(tasks: DataFrame) -> DataFrame:
    """Probability that a task finishes after its deadline: the late rate of
    its (department, priority) group in training, shrunk toward its
    department's rate, which is shrunk toward the overall rate."""
    labelled = tasks.where(is_finished(F.col("status")) & F.col("deadline").isNotNull()).withColumn(
        "late", (F.col("updated_at") > F.col("deadline")).cast("double"))
    train = labelled.where(~_held_out())
    overall = train.agg(F.avg("late").alias("p0"))
    dept = train.groupBy("department_id").agg(F.sum("late").alias("d_k"), F.count(F.lit(1)).alias("d_n"))
    grp = train.groupBy("department_id", "priority").agg(F.sum("late").alias("g_k"), F.count(F.lit(1)).alias("g_n"))
    targets = (labelled.where(_held_out()).select("id", "department_id", "priority")
               .unionByName(tasks.where(~is_finished(F.col("status")) & F.col("deadline").isNotNull())
                            .select("id", "department_id", "priority")))
    j = (targets.join(grp, ["department_id", "priority"], "left").join(dept, "department_id", "left")
         .crossJoin(F.broadcast(overall)))
    m = F.lit(PRIOR_WEIGHT)
    p_dept = (F.coalesce("d_k", F.lit(0.0)) + m * F.col("p0")) / (F.coalesce("d_n", F.lit(0)) + m)
    p_grp = (F.coalesce("g_k", F.lit(0.0)) + m * p_dept) / (F.coalesce("g_n", F.lit(0)) + m)
    return j.select(F.col("id").alias("task_id"), F.least(F.greatest(p_grp, F.lit(0.0)), F.lit(1.0)).alias("risk"))
