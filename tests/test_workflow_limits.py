import datetime as dt
import json

from pyspark.sql import functions as F

from tests.conftest import data_dir
from worklens.operators import workflow
from worklens.plans.defaults import workspace


def test_extreme_values_are_judged_and_stop_nothing(spark):
    """A position beyond 32 bits is refused; a deadline in the year 9999 is kept to the microsecond."""
    ws = workspace(spark, data_dir())
    director = ws.users.where("role = 'director' AND status = 'active'").first()["id"]
    tasks = ws.tasks.where("status <> 'Закрыта'").orderBy("id").limit(2).collect()
    sent = dt.datetime(2025, 4, 2)
    bodies = ['{"version": %d, "position": 3000000000}' % tasks[0]["version"],
              '{"version": %d, "deadline": "9999-12-31T23:59:59.123Z"}' % tasks[1]["version"]]
    rows = [(i, sent, sent, "10.0.0.1", None, director, "PATCH", f"/api/tasks/{task['id']}", body)
            for i, (task, body) in enumerate(zip(tasks, bodies))]
    requests = spark.createDataFrame(rows, ws.api_requests.schema)
    found = {r["request_id"]: r for r in workflow.judge_task_commands(requests, ws.tasks, ws.users)
             .withColumn("text", F.col("deadline").cast("string")).drop("deadline").collect()}
    assert found[0]["code"] == 422
    assert found[1]["code"] == 200 and found[1]["text"] == "9999-12-31 23:59:59.123"


def test_history_keeps_the_reason_of_any_hand_over(spark):
    """Ids are new, and a reason alone does not make a hand-over a return."""
    ws = workspace(spark, data_dir())
    director = ws.users.where("role = 'director' AND status = 'active'").first()["id"]
    task = ws.tasks.where("status = 'На утверждении директора'").first()
    body = '{"action": "approve", "reason": "Всё верно"}'
    row = (3, dt.datetime(2025, 4, 2), dt.datetime(2025, 4, 2), "10.0.0.1", None, director, "POST",
           f"/api/tasks/{task['id']}/workflow", body)
    judged = workflow.judge_task_commands(spark.createDataFrame([row], ws.api_requests.schema), ws.tasks, ws.users)
    entry = workflow.derive_task_history(judged, ws.task_history).collect()
    assert [(e["id"], e["action"], json.loads(e["changes"])["reason"]) for e in entry] == [
        (ws.task_history.agg(F.max("id")).first()[0] + 3, "transferred", "Всё верно")]
