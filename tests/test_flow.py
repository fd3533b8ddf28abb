import datetime as dt

from tests.conftest import data_dir
from worklens.operators import flow
from worklens.plans.defaults import workspace


def moment(day, hour=12):
    return dt.datetime(2025, 1, day, hour)


def test_odd_histories(spark):
    """Entries before the creation, at the same time, without a status, repeated, and of unknown tasks."""
    ws = workspace(spark, data_dir())
    fields = ws.tasks.schema.names
    first = ws.tasks.first().asDict()
    tasks = [{**first, "id": n, "status": status, "created_at": moment(2), "updated_at": moment(5), "deadline": moment(4), "return_count": n % 2}
             for n, status in ((1, "Выполнена"), (2, "Новая"), (3, "Закрыта"), (4, "Закрыта"))]
    tasks = spark.createDataFrame([tuple(task[name] for name in fields) for task in tasks], ws.tasks.schema)
    review = "На проверке руководителя"
    entries = [
        (1, 1, "a", "transferred", '{"status": "В работе", "stage": "Эксперт"}', moment(3)),
        (2, 1, "b", "transferred", f'{{"status": "{review}", "stage": "Эксперт"}}', moment(3)),
        (3, 1, "c", "updated", '{"status": null, "title": "x"}', moment(4)),
        (4, 1, "d", "returned", '{"status": 5, "stage": "Директор"}', moment(4)),
        (5, 2, "e", "updated", '{"status": "Закрыта"}', moment(1)),
        (6, 3, None, "transferred", f'{{"status": "{review}"}}', moment(3)),
        (7, 99, "f", "transferred", f'{{"status": "{review}", "stage": "Эксперт"}}', moment(3)),
        (8, 4, "g", "updated", '{"status": "Иное"}', moment(5, 0)),
        (9, 4, "g", "transferred", "not json", moment(3)),
    ]
    history = spark.createDataFrame(entries + entries[:3], ws.task_history.schema)
    found = {(row.day.day, row.status): row.tasks for row in
             flow.status_flow_by_day(tasks, history, dt.date(2025, 1, 1), dt.date(2025, 1, 6)).where("tasks > 0").collect()}
    assert found == {(2, "Новая"): 3, (3, "Новая"): 1, (4, "Новая"): 1, (3, review): 2, (4, review): 2, (5, review): 2, (6, review): 2,
                     **{(day, "Закрыта"): 1 for day in range(2, 7)}}
    assert flow.status_flow_by_day(tasks, history, dt.date(2025, 1, 1), dt.date(2025, 1, 6)).count() == 6 * 8
    assert sorted(map(tuple, flow.workflow_paths(tasks, history).collect())) == [("", 3, 2, 3.0), ("Эксперт > Директор", 1, 1, 3.0)]
    credit = {row.user_id: tuple(row)[1:] for row in flow.finished_work_credit(tasks, history).collect()}
    assert credit == {"b": (1, 1, 1), None: (2, 2, 1)}
