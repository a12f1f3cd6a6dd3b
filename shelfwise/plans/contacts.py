"""Manager contacts: sign-up admission, rule checks, duplicate e-mails and
resolving alert requests to recipients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.admission import admit_in_order
from shelfwise.operators.dedup import one_per_id
from shelfwise.operators.ordering import rank_with_prefix
from shelfwise.operators.rules import rule_violations
from shelfwise.sources.tables import Tables

CONTACT_TEXT = ("name", "email", "phone", "store_name", "department", "address", "location")
REQUIRED = ("name", "email", "phone", "address", "location")
ROLE_FIELD = {"store": "store_name", "inventory": "department"}
MAX_TEXT = 255


def signups(t: Tables) -> DataFrame:
    """Sign-up posts, one per signup_id."""
    return one_per_id(t.manager_signups, "signup_id")


def manager_rules() -> dict[str, F.Column]:
    """The contact table's required-field and length rules (true = fails)."""
    rules = {f"null_{c}": F.col(c).isNull() for c in REQUIRED}
    for role, col in ROLE_FIELD.items():
        rules[f"null_{col}"] = (F.col("role") == role) & F.col(col).isNull()
    for c in CONTACT_TEXT:
        rules[f"long_{c}"] = F.length(c) > MAX_TEXT
    return rules


def manager_rule_violations(t: Tables) -> DataFrame:
    """Sign-ups breaking the contact table's rules, with every reason."""
    return rule_violations(signups(t), ["signup_id"], manager_rules())


def contact_duplicates(t: Tables) -> DataFrame:
    """E-mail addresses (trimmed, lower-cased) held by two or more managers."""
    m = t.managers.select(F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")).alias("email_key"), "role").filter(F.col("email_key").isNotNull())
    g = m.groupBy("email_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("contact_count"),
        F.count_distinct("role").cast("bigint").alias("role_count"),
        F.array_sort(F.collect_set("role")).alias("roles"))
    return g.filter(F.col("contact_count") >= 2)


def alert_recipient_lookup(t: Tables) -> DataFrame:
    """Each alert request resolved to its manager's name and e-mail."""
    r = t.alert_requests.select("request_id", "manager_id", "role")
    m = t.managers.select("manager_id", "role", "name", "email", F.lit(True).alias("_hit"))
    j = r.join(m, ["manager_id", "role"], "left")
    return j.select("request_id", "manager_id", "role", F.coalesce("_hit", F.lit(False)).alias("found"),
                    "name", "email")


def manager_signup_admission(t: Tables) -> DataFrame:
    """Admit sign-ups in order of submission unless the e-mail (ignoring
    case) or the phone is already registered, or taken by an earlier
    admitted sign-up, for the same role."""
    s = signups(t).select("signup_id", "submitted_at", "role", F.lower("email").alias("email_key"), "phone")
    registered = t.managers.select("role", F.lower("email").alias("email_key"), "phone")
    known_emails = registered.select("role", "email_key").dropna().distinct().withColumn("_reg_email", F.lit(True))
    known_phones = registered.select("role", "phone").dropna().distinct().withColumn("_reg_phone", F.lit(True))
    s = s.join(known_emails, ["role", "email_key"], "left").join(known_phones, ["role", "phone"], "left")
    ranked = rank_with_prefix(s, [F.col("submitted_at").asc(), F.col("signup_id").asc()])
    decided = admit_in_order(ranked, "signup_id", "position", ["role"],
                             [("email_key", "_reg_email", "duplicate_email"),
                              ("phone", "_reg_phone", "duplicate_phone")])
    return decided.select("signup_id", "role", "admitted", "reason")


def admitted_managers(t: Tables, decisions: DataFrame | None = None) -> DataFrame:
    """Manager rows for admitted sign-ups, numbered after the highest
    manager_id of their role, in order of submission."""
    decisions = decisions if decisions is not None else manager_signup_admission(t)
    admitted = signups(t).join(decisions.filter("admitted").select("signup_id"), "signup_id", "left_semi")
    ranked = rank_with_prefix(admitted, [F.col("role").asc(), F.col("submitted_at").asc(),
                                         F.col("signup_id").asc()])
    first = ranked.groupBy("role").agg(F.min("position").alias("_first"))
    top = t.managers.groupBy("role").agg(F.max("manager_id").alias("_top"))
    j = ranked.join(first, "role").join(top, "role", "left")
    new_id = F.coalesce("_top", F.lit(0)) + F.col("position") - F.col("_first") + 1
    return j.select(new_id.cast("bigint").alias("manager_id"), "role", *CONTACT_TEXT)


def append_admitted_managers(t: Tables, target: str) -> int:
    """Append the admitted sign-ups to the managers table stored as Parquet
    at ``target``; returns the number of rows appended."""
    rows = admitted_managers(t).checkpoint(eager=True)
    rows.write.mode("append").parquet(target)
    return rows.count()


CONTACT_DUPLICATES_SQL = """
SELECT lower(trim(email)) AS email_key, count(*) AS contact_count, count(DISTINCT role) AS role_count,
       list_sort(list(DISTINCT role)) AS roles
FROM managers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

ALERT_RECIPIENT_LOOKUP_SQL = """
SELECT r.request_id, r.manager_id, r.role, m.manager_id IS NOT NULL AS found, m.name, m.email
FROM alert_requests r LEFT JOIN managers m ON m.manager_id = r.manager_id AND m.role = r.role
"""

MANAGER_RULE_VIOLATIONS_SQL = """
WITH s AS (SELECT DISTINCT * FROM manager_signups),
v AS (SELECT signup_id, list_sort(list_filter([
        CASE WHEN name IS NULL THEN 'null_name' END, CASE WHEN email IS NULL THEN 'null_email' END,
        CASE WHEN phone IS NULL THEN 'null_phone' END, CASE WHEN address IS NULL THEN 'null_address' END,
        CASE WHEN location IS NULL THEN 'null_location' END,
        CASE WHEN role = 'store' AND store_name IS NULL THEN 'null_store_name' END,
        CASE WHEN role = 'inventory' AND department IS NULL THEN 'null_department' END,
        CASE WHEN length(name) > 255 THEN 'long_name' END, CASE WHEN length(email) > 255 THEN 'long_email' END,
        CASE WHEN length(phone) > 255 THEN 'long_phone' END,
        CASE WHEN length(store_name) > 255 THEN 'long_store_name' END,
        CASE WHEN length(department) > 255 THEN 'long_department' END,
        CASE WHEN length(address) > 255 THEN 'long_address' END,
        CASE WHEN length(location) > 255 THEN 'long_location' END], lambda x: x IS NOT NULL)) AS violations
      FROM s)
SELECT * FROM v WHERE len(violations) > 0
"""
