"""The raw API request log as a typed, de-duplicated table of requests.

Every change job starts here: it keeps only the routes it judges (a cheap
filter that reaches the Parquet scan), drops repeated copies of a request
and parses the JSON body once into a VARIANT column.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import is_json_object, path_without_query

# Every route of the API as (method, path template).  Templates name their
# path ids; each id matches one path segment, and a trailing slash is allowed.
ROUTES: list[tuple[str, str]] = [
    ("POST", "/api/auth/login"),
    ("POST", "/api/auth/logout"),
    ("GET", "/api/auth/me"),
    ("GET", "/api/tasks"),
    ("POST", "/api/tasks"),
    ("GET", "/api/tasks/{id}"),
    ("PATCH", "/api/tasks/{id}"),
    ("DELETE", "/api/tasks/{id}"),
    ("POST", "/api/tasks/{id}/workflow"),
    ("POST", "/api/tasks/{id}/comments"),
    ("PATCH", "/api/tasks/{id}/comments/{commentId}"),
    ("DELETE", "/api/tasks/{id}/comments/{commentId}"),
    ("POST", "/api/tasks/{id}/checklist"),
    ("PATCH", "/api/tasks/{id}/checklist/{itemId}"),
    ("DELETE", "/api/tasks/{id}/checklist/{itemId}"),
    ("POST", "/api/files/tasks/{taskId}"),
    ("GET", "/api/files/{id}"),
    ("DELETE", "/api/files/{id}"),
    ("GET", "/api/users"),
    ("POST", "/api/users"),
    ("PATCH", "/api/users/{id}"),
    ("DELETE", "/api/users/{id}"),
    ("POST", "/api/users/{id}/reset-password"),
    ("POST", "/api/admin/departments"),
    ("DELETE", "/api/admin/departments/{id}"),
    ("GET", "/api/admin/audit-logs"),
    ("GET", "/api/departments"),
    ("GET", "/api/notifications"),
    ("PATCH", "/api/notifications/{id}/read"),
    ("GET", "/api/projects"),
    ("POST", "/api/projects"),
    ("PATCH", "/api/projects/{projectId}"),
    ("DELETE", "/api/projects/{projectId}"),
    ("POST", "/api/projects/{projectId}/boards"),
    ("PATCH", "/api/projects/{projectId}/boards/{boardId}"),
    ("DELETE", "/api/projects/{projectId}/boards/{boardId}"),
    ("GET", "/api/dashboard"),
    ("GET", "/api/analytics"),
    ("GET", "/api/calendar"),
    ("GET", "/api/search"),
    ("GET", "/api/health"),
]


def route_pattern(template: str) -> str:
    parts = []
    for seg in template.strip("/").split("/"):
        parts.append("([^/]+)" if seg.startswith("{") else re.escape(seg))
    return "^/" + "/".join(parts) + "/?$"


def route_of(method: Column, path: Column) -> tuple[Column, Column, Column]:
    """(route template, first path id, second path id) for a request."""
    bare = path_without_query(path)
    route = F.lit("OTHER")
    first = F.lit(None).cast("string")
    second = F.lit(None).cast("string")
    for m, template in reversed(ROUTES):
        pat = route_pattern(template)
        hit = (method == m) & bare.rlike(pat)
        n_ids = template.count("{")
        route = F.when(hit, F.lit(f"{m} {template}")).otherwise(route)
        if n_ids >= 1:
            first = F.when(hit, F.regexp_extract(bare, pat, 1)).otherwise(first)
        if n_ids >= 2:
            second = F.when(hit, F.regexp_extract(bare, pat, 2)).otherwise(second)
    return route, first, second


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (repeated log rows are copies)."""
    return requests.dropDuplicates(["request_id"])


def parse_request_log(requests: DataFrame) -> DataFrame:
    """One row per distinct request with its route template and path ids."""
    route, first, second = route_of(F.col("method"), F.col("path"))
    return distinct_requests(requests).select(
        "request_id", "received_at", "actor_id", "ip", route.alias("route"), first.alias("entity_id"),
        second.alias("sub_id"), "body",
        (F.col("body").isNull() | is_json_object(F.col("body"))).alias("body_ok"),
    )


def requests_for(requests: DataFrame, method: str, template: str, distinct: bool = True) -> DataFrame:
    """Distinct requests of one route, with ``entity_id``, ``sub_id``, a
    parsed body ``v`` (NULL unless a JSON object) and the query string.

    Streams pass ``distinct=False`` if they drop copies in a state of their own.
    """
    prefix = template.split("{")[0].rstrip("/") or "/"
    pat = route_pattern(template)
    bare = path_without_query(F.col("path"))
    r = requests.where((F.col("method") == method) & F.col("path").startswith(prefix))
    r = r.where(bare.rlike(pat))
    r = distinct_requests(r) if distinct else r
    n_ids = template.count("{")
    return r.select(
        "request_id", "received_at", "logged_at", "ip", "session_id", "actor_id", "method", "path", "body",
        (F.regexp_extract(bare, pat, 1) if n_ids >= 1 else F.lit(None).cast("string")).alias("entity_id"),
        (F.regexp_extract(bare, pat, 2) if n_ids >= 2 else F.lit(None).cast("string")).alias("sub_id"),
        F.when(is_json_object(F.col("body")), F.try_parse_json(F.col("body"))).alias("v"),
        F.regexp_extract(F.col("path"), r"\?(.*)$", 1).alias("query"),
    )
