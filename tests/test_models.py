"""Held-out quality of the predictive reports against simple baselines."""

import duckdb

from tests.conftest import data_dir
from worklens.plans import models


def test_models_beat_their_baselines(spark):
    root = data_dir("sf0.01")
    con = duckdb.connect()
    con.register("p", models.completion_time_model(spark, root).toPandas())
    con.register("r", models.overdue_risk_model(spark, root).toPandas())
    t = f"read_parquet('{root}/tasks.parquet')"
    mae, base = con.execute(f"""
      WITH f AS (SELECT id, department_id, (epoch_us(updated_at) - epoch_us(created_at)) / 86400e6 AS d FROM {t}
                 WHERE status IN ('Выполнена', 'Закрыта')),
      tr AS (SELECT * FROM f WHERE id % 5 <> 0), ho AS (SELECT * FROM f WHERE id % 5 = 0),
      dm AS (SELECT department_id, median(d) AS m FROM tr GROUP BY 1)
      SELECT avg(abs(p.predicted_days - ho.d)), avg(abs(coalesce(dm.m, (SELECT median(d) FROM tr)) - ho.d))
      FROM ho JOIN p ON p.task_id = ho.id LEFT JOIN dm USING (department_id)""").fetchone()
    assert mae <= 1.05 * base
    brier, base_brier = con.execute(f"""
      WITH f AS (SELECT id, (updated_at > deadline)::INT AS y FROM {t}
                 WHERE status IN ('Выполнена', 'Закрыта') AND deadline IS NOT NULL)
      SELECT avg((r.risk - f.y) ^ 2), avg(((SELECT avg(y) FROM f WHERE id % 5 <> 0) - f.y) ^ 2)
      FROM f JOIN r ON r.task_id = f.id WHERE f.id % 5 = 0""").fetchone()
    assert brier <= base_brier + 0.01
    assert con.execute("SELECT min(predicted_days) FROM p").fetchone()[0] >= 0
