"""Changes of user accounts by administrators, in the order in which they were asked for.

Who may ask, and whether an administrator may step back, depends on earlier changes: one active administrator has to
remain.  Only changes of accounts that are or become administrators can alter that, so these few are judged one after the
other.  All others are judged at once, each by the state that its actor's account had at the time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.columns import is_uuid, json_is_null
from worklens.operators import changes as C
from worklens.operators import validation as VR
from worklens.session import cut_lineage, ship_by_value
from worklens.sources.request_log import requests_for

ship_by_value(__name__)

BODY = {"full_name": ("fullName", VR.trimmed), "position": ("position", VR.trimmed), "department_id": ("departmentId", VR.sent),
        "role": ("role", VR.sent), "email": ("email", VR.sent), "phone": ("phone", VR.trimmed), "initials": ("initials", VR.trimmed)}
"""Columns of an account, each with the body's key and how its value is read."""
ADMIN_SCHEMA = "request_id long, allowed boolean, code int"


def _asked(requests: DataFrame) -> DataFrame:
    """Requests to create, replace or reset an account, with the values sent and whether the fields are right."""
    values = {name: F.when(~json_is_null(F.col("v"), key), read(key)) for name, (key, read) in BODY.items()}
    kinds = [("create", "POST", "/api/users", VR.user_rules(True)), ("replace", "PATCH", "/api/users/{id}", VR.user_rules(False)),
             ("reset", "POST", "/api/users/{id}/reset-password", [("password", VR.password_ok())])]
    asked = None
    for kind, method, route, rules in kinds:
        found = requests_for(requests, method, route)
        wrong = F.size(VR.failures(rules)) > 0
        wrong = wrong if kind == "create" else wrong | ~is_uuid(F.col("entity_id"))
        found = found.select("request_id", "received_at", "ip", "actor_id", F.col("entity_id").alias("user_id"), F.lit(kind).alias("kind"),
                             wrong.alias("wrong"), VR.trimmed("username").alias("username"), VR.sent("status").alias("status"),
                             *[value.alias(name) for name, value in values.items()])
        asked = found if asked is None else asked.unionByName(found)
    return asked


def _judge_admins(admins: dict[str, tuple[str, str]]):
    """Judge requests on accounts of administrators, which arrive in order, by what the accepted ones before left."""

    def judge(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, names = dict(admins), set()
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                allowed, code = state.get(row.actor_id) == ("admin", "active"), 200
                if allowed and row.kind == "create":
                    if row.wrong:
                        code = 422
                    elif row.taken or row.username in names:
                        code = 409
                    elif not row.department_known:
                        code = 422
                    else:
                        code, state[f"created by {row.request_id}"] = 201, (row.role, "active")
                        names.add(row.username)
                elif allowed:
                    steps_back = (row.role, row.status) != ("admin", "active")
                    if row.wrong or (steps_back and row.user_id == row.actor_id):
                        code = 422
                    elif steps_back and state.get(row.user_id, ("", ""))[0] == "admin" and list(state.values()).count(("admin", "active")) <= 1:
                        code = 409
                    elif not row.known:
                        code = 404
                    elif row.taken:
                        code = 409
                    elif not row.department_known:
                        code = 422
                    else:
                        state[row.user_id] = (row.role, row.status)
                found.append((row.request_id, allowed, code))
            yield pd.DataFrame(found, columns=["request_id", "allowed", "code"])

    return judge


def _at_the_time(requests: DataFrame, users: DataFrame, accepted: DataFrame) -> DataFrame:
    """Role and status that each request's actor had when it was received."""
    change = F.struct("received_at", "request_id", "role", "status")
    changes = accepted.groupBy(F.col("user_id").alias("actor_id")).agg(F.sort_array(F.collect_list(change)).alias("changes"))
    known = users.select(F.col("id").alias("actor_id"), F.col("role").alias("first_role"), F.col("status").alias("first_status"))
    earlier = F.filter("changes", lambda one: (one.received_at < F.col("received_at"))
                       | ((one.received_at == F.col("received_at")) & (one.request_id < F.col("request_id"))))
    return (requests.join(known, "actor_id", "left").join(changes, "actor_id", "left")
            .withColumn("last", F.try_element_at(earlier, F.lit(-1)))
            .withColumns({"a_role": F.coalesce("last.role", "first_role"), "a_status": F.coalesce("last.status", "first_status")})
            .drop("changes", "last", "first_role", "first_status"))


def _with_taken(asked: DataFrame, users: DataFrame, admins: DataFrame) -> DataFrame:
    """Mark requests for a user name or an address that another account has or an administrator asked for earlier."""
    own = F.coalesce("user_id", F.col("request_id").cast("string"))
    names = users.select("username", F.lit(True).alias("name_taken"))
    owners = users.where("email IS NOT NULL").select("email", F.col("id").alias("owner"))
    first = (asked.where("email IS NOT NULL AND NOT wrong").join(admins.withColumnRenamed("user_id", "actor_id"), "actor_id", "left_semi")
             .groupBy("email").agg(F.min_by(own, F.struct("received_at", "request_id")).alias("first")))
    elsewhere = F.coalesce(F.coalesce("owner", "first") != own, F.lit(False))
    return (asked.join(names, "username", "left").join(owners, "email", "left").join(first, "email", "left")
            .withColumn("taken", ((F.col("kind") == "create") & F.col("name_taken").isNotNull()) | ((F.col("kind") != "reset") & elsewhere))
            .drop("name_taken", "owner", "first"))


def judge_user_changes(requests: DataFrame, users: DataFrame, departments: DataFrame) -> DataFrame:
    """Every request to create, replace or reset an account, with its code and the values it sent.

    An e-mail address that two administrators' requests ask for goes to the account named first.
    """
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("known"))
    places = departments.select(F.col("id").alias("department_id"), F.lit(True).alias("department_known"))
    asked = cut_lineage(_asked(requests).join(known, "user_id", "left").join(places, "department_id", "left").withColumns({
        "known": F.coalesce("known", F.lit(False)),
        "department_known": F.coalesce("department_known", F.col("department_id").isNull())}))
    first = users.where("role = 'admin'").select(F.col("id").alias("user_id"))
    admins = first.union(asked.where("kind = 'replace' AND role = 'admin' AND NOT wrong AND known").select("user_id")).distinct()
    asked = cut_lineage(_with_taken(asked, users, admins))
    # Accounts of administrators are few whatever the size of the log, and their changes are judged in one ordered pass.
    start = {row.id: (row.role, row.status) for row in users.join(admins.withColumnRenamed("user_id", "id"), "id", "left_semi").collect()}
    replaced, created = asked.where("kind = 'replace'"), asked.where("kind = 'create'")
    new_admins = created.join(created.where("role = 'admin'").select("username").distinct(), "username", "left_semi")
    ordered = (replaced.join(admins, "user_id", "left_semi").unionByName(new_admins)
               .repartition(1).sortWithinPartitions("received_at", "request_id"))
    judged_admins = cut_lineage(ordered.mapInPandas(_judge_admins(start), ADMIN_SCHEMA)).where("allowed").select(
        "request_id", F.col("code").alias("admin_code"))

    asked = asked.join(judged_admins, "request_id", "left")
    changes = ["user_id", "received_at", "request_id", "role", "status"]
    admin_changes = asked.where("admin_code = 200").select(changes)
    by_admins = _at_the_time(asked, users, admin_changes).where("a_role = 'admin' AND a_status = 'active'")
    other_changes = by_admins.where("kind = 'replace' AND admin_code IS NULL AND NOT wrong AND known AND NOT taken AND department_known")
    judged = _at_the_time(asked, users, cut_lineage(admin_changes.union(other_changes.select(changes))))
    place = F.struct("received_at", "request_id")
    fit = judged.where("kind = 'create' AND a_role = 'admin' AND a_status = 'active' AND NOT wrong AND department_known AND NOT taken")
    first_of_name = fit.groupBy("username").agg(F.min(place).alias("named_first"))
    taken = F.col("taken") | ((F.col("kind") == "create") & F.coalesce(F.col("named_first") < place, F.lit(False)))
    code = (F.when(~F.coalesce(F.col("a_status") == "active", F.lit(False)), 401).when(F.col("a_role") != "admin", 403)
            .when(F.col("admin_code").isNotNull(), F.col("admin_code")).when(F.col("wrong"), 422)
            .when((F.col("kind") != "create") & ~F.col("known"), 404).when(taken, 409)
            .when((F.col("kind") != "reset") & ~F.col("department_known"), 422)
            .when(F.col("kind") == "create", 201).when(F.col("kind") == "replace", 200).otherwise(204))
    return cut_lineage(judged.join(first_of_name, "username", "left").withColumn("code", code.cast("int"))
                       .drop("admin_code", "named_first", "taken", "known", "department_known", "wrong", "a_role", "a_status"))


def revocations(judged: DataFrame) -> DataFrame:
    """user_id and received_at of the accepted changes that end all sessions of an account."""
    ends = (F.col("kind") == "reset") | ((F.col("kind") == "replace") & (F.col("status") != "active"))
    return judged.where((F.col("code") < 300) & ends).select("user_id", "received_at")


def revoke_sessions(sessions: DataFrame, revoked: DataFrame) -> DataFrame:
    """End the sessions that were open when a change revoked them; an earlier end stays."""
    first = (sessions.select("id", "user_id", "created_at").join(revoked, "user_id").where("received_at >= created_at")
             .groupBy("id").agg(F.min("received_at").alias("ended")))
    return (sessions.join(first, "id", "left").withColumn("revoked_at", F.coalesce("revoked_at", "ended")).select(*sessions.columns))


def apply_user_changes(requests: DataFrame, users: DataFrame, departments: DataFrame, sessions: DataFrame) -> C.Judged:
    """Judge changes of accounts and apply the accepted ones; blocked accounts and new passwords end all sessions."""
    judged = judge_user_changes(requests, users, departments)
    ok, names = judged.where(F.col("code") < 300), [*BODY, "status"]
    last = (ok.where("kind = 'replace'").groupBy(F.col("user_id").alias("id"))
            .agg(F.max_by(F.struct(*names), F.struct("received_at", "request_id")).alias("new")))
    touched = ok.where("kind <> 'create'").groupBy(F.col("user_id").alias("id")).agg(F.max("received_at").alias("touched"))
    changed = {name: F.when(F.col("new").isNotNull(), F.col(f"new.{name}")).otherwise(F.col(name)) for name in names}
    changed["updated_at"] = F.coalesce("touched", "updated_at")
    kept = users.join(last, "id", "left").join(touched, "id", "left").select(
        *[changed[name].alias(name) if name in changed else F.col(name) for name in users.columns])
    created = ok.where("kind = 'create'").withColumns({
        "id": C.new_id("user"), "status": F.lit("active"), "created_at": F.col("received_at"), "updated_at": F.col("received_at")})
    return C.Judged(judged.select("request_id", "code"), {
        "users": kept.unionByName(created.select(*users.columns)), "user_sessions": revoke_sessions(sessions, revocations(judged))})
