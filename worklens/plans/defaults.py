"""Default parameters of the named jobs.

Reports are computed for a fixed instant and a principal chosen by rule from
the data, so that reruns give the same answer.  The SQL statements next to
each job pick the same principal with the same rule.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from worklens.operators.access import Principal, first_user_with_role
from worklens.sources.workspace import Workspace

# End of the exported snapshot: the instant reports are computed at.
AS_OF = "2025-04-01T00:00:00Z"
AS_OF_SQL = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"

# The default principal: the active director with the smallest id.
DIRECTOR_SQL = ("(SELECT id FROM users WHERE role = 'director' AND coalesce(status, 'active') = 'active' "
                "ORDER BY id LIMIT 1)")
# A second principal for department-scoped views: the first active manager with a department.
MANAGER_SQL = ("(SELECT id FROM users WHERE role = 'manager' AND coalesce(status, 'active') = 'active' "
               "AND department_id IS NOT NULL ORDER BY id LIMIT 1)")
DEPUTY_SQL = ("(SELECT id FROM users WHERE role = 'deputy' AND coalesce(status, 'active') = 'active' "
              "ORDER BY id LIMIT 1)")


def workspace(spark: SparkSession, root: str) -> Workspace:
    """The tables under ``root``.  Jobs compute in UTC, like the data."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Workspace(spark, root)


def director(ws: Workspace) -> Principal:
    return first_user_with_role(ws.users, "director")


def manager(ws: Workspace) -> Principal:
    return first_user_with_role(ws.users, "manager", with_department=True)


def deputy(ws: Workspace) -> Principal:
    return first_user_with_role(ws.users, "deputy")
