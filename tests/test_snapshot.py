import os

import pytest

from tests.conftest import data_dir
from worklens.sources import snapshot as S
from worklens.sources.workspace import Workspace


def test_round_trip_and_corruption(spark, scratch_dir):
    ws = Workspace(spark, data_dir("sf0.001"))
    dest = os.path.join(scratch_dir, "snap")
    counts = {r["table_name"]: r["rows"] for r in S.export_snapshot(ws, dest, ["departments", "tasks"]).collect()}
    assert counts == {"departments": ws.departments.count(), "tasks": ws.tasks.count()}
    restored, _ = S.restore_snapshot(spark, dest)
    assert restored.tasks.exceptAll(ws.tasks).count() == 0
    assert ws.tasks.exceptAll(restored.tasks).count() == 0
    part = next(f for f in os.listdir(os.path.join(dest, "tasks.parquet")) if f.endswith(".parquet"))
    with open(os.path.join(dest, "tasks.parquet", part), "ab") as fh:
        fh.write(b"corrupted on purpose by this test")
    with pytest.raises(S.SnapshotMismatch):
        S.restore_snapshot(spark, dest)
