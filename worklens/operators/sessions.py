"""Session table maintenance from the request log: logins open sessions,
logouts revoke one, password resets and deactivations revoke all of a
user's earlier sessions (an earlier revocation time is kept), and an
optional purge drops dead sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import ts
from worklens.operators import changes as C
from worklens.operators.requests import resolve_login_users
from worklens.operators.users import judge_user_changes, revocations, revoke_sessions
from worklens.sources.request_log import requests_for

SESSION_TTL_HOURS = 8


def maintain_sessions(requests: DataFrame, sessions: DataFrame, users: DataFrame, departments: DataFrame, as_of=None,
                      ttl_hours: int = SESSION_TTL_HOURS) -> DataFrame:
    logins = requests_for(requests, "POST", "/api/auth/login").join(
        resolve_login_users(requests, users).where(F.col("eligible")).select("request_id", "user_id"), "request_id")
    opened = logins.select(
        C.new_id("session").alias("id"), "user_id",
        (F.col("received_at") + F.expr(f"INTERVAL {ttl_hours} HOURS")).alias("expires_at"),
        F.lit(None).cast("timestamp").alias("revoked_at"), F.col("received_at").alias("created_at"))
    logouts = (requests_for(requests, "POST", "/api/auth/logout").where(F.col("session_id").isNotNull())
               .groupBy(F.col("session_id").alias("id")).agg(F.min("received_at").alias("_logout")))
    revoked = revocations(judge_user_changes(requests, users, departments))
    # Whichever came first ended a session, unless it had ended before the log.
    table = sessions.unionByName(opened).withColumn("_before", F.col("revoked_at")).withColumn("revoked_at", F.lit(None).cast("timestamp"))
    out = (revoke_sessions(table, revoked).join(logouts, "id", "left")
           .withColumn("revoked_at", F.coalesce("_before", F.least("_logout", "revoked_at"))).select(*sessions.columns))
    if as_of is not None:
        out = out.where(F.col("revoked_at").isNull() & (F.col("expires_at") > ts(as_of)))
    return out
