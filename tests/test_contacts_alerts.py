import html
import json
import re

import pytest

from shelfwise.plans import contacts
from shelfwise.sources.tables import Tables
from tests.oracle import assert_matches_sql, duck

SQL_CASES = [
    (contacts.contact_duplicates, contacts.CONTACT_DUPLICATES_SQL),
    (contacts.alert_recipient_lookup, contacts.ALERT_RECIPIENT_LOOKUP_SQL),
    (contacts.manager_rule_violations, contacts.MANAGER_RULE_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_contact_jobs_match_reference_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_matches_sql(job(Tables(spark, source)), source, sql)


def _admit_sequentially(registered, posts):
    """Plain one-at-a-time version of the admission rule."""
    emails = {(r, e.lower()) for r, e, _ in registered if e is not None}
    phones = {(r, p) for r, _, p in registered if p is not None}
    out = {}
    for sid, role, email, phone in posts:
        ek = email.lower() if email is not None else None
        if ek is not None and (role, ek) in emails:
            out[sid] = (False, "duplicate_email")
        elif phone is not None and (role, phone) in phones:
            out[sid] = (False, "duplicate_phone")
        else:
            out[sid] = (True, None)
            if ek is not None:
                emails.add((role, ek))
            if phone is not None:
                phones.add((role, phone))
    return out


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir", "sf_small"])
def test_signup_admission_equals_sequential_rule(spark, request, which):
    source = request.getfixturevalue(which)
    con = duck(source)
    registered = con.sql("SELECT role, email, phone FROM managers").fetchall()
    posts = con.sql("SELECT DISTINCT signup_id, submitted_at, role, email, phone FROM manager_signups "
                    "ORDER BY submitted_at, signup_id").fetchall()
    expected = _admit_sequentially(registered, [(p[0], p[2], p[3], p[4]) for p in posts])
    got = {r.signup_id: (r.admitted, r.reason)
           for r in contacts.manager_signup_admission(Tables(spark, source)).collect()}
    assert got == expected


def test_admission_chains_resolve(spark):
    import datetime as dt
    # made-up contacts: each post shares a key with the previous one
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    posts = [(1, "a@x", "1"), (2, "a@x", "2"), (3, "b@x", "2"), (4, "b@x", "3"), (5, "c@x", "3"),
             (6, "C@X", "9"), (7, "d@x", ""), (8, "e@x", ""), (9, None, None), (10, None, None)]
    rows = [(i, base + dt.timedelta(minutes=i), "store", "n", e, p, "s", None, "addr", "loc") for i, e, p in posts]
    signups = spark.createDataFrame(rows, "signup_id long, submitted_at timestamp, role string, name string, "
                                          "email string, phone string, store_name string, department string, "
                                          "address string, location string")
    managers = spark.createDataFrame([(1, "inventory", "m", "c@x", "5", None, "d", "a", "l")],
                                     "manager_id long, role string, name string, email string, phone string, "
                                     "store_name string, department string, address string, location string")
    t = Tables(spark, "/nonexistent", {"manager_signups": signups, "managers": managers})
    got = {r.signup_id: (r.admitted, r.reason) for r in contacts.manager_signup_admission(t).collect()}
    expected = _admit_sequentially([("inventory", "c@x", "5")],
                                   [(i, "store", e, p) for i, e, p in posts])
    assert got == expected
    new = contacts.admitted_managers(t).collect()
    assert sorted(r.manager_id for r in new) == list(range(1, len(new) + 1))


def test_append_admitted_managers(spark, sf_mid, scratch):
    t = Tables(spark, sf_mid)
    target = f"{scratch}/managers"
    t.managers.write.parquet(target)
    stored = t.with_tables(managers=spark.read.parquet(target))
    added = contacts.append_admitted_managers(stored, target)
    admitted = contacts.manager_signup_admission(t).filter("admitted").count()
    after = spark.read.parquet(target)
    assert added == admitted and after.count() == t.managers.count() + admitted
    assert after.groupBy("role", "manager_id").count().filter("count > 1").count() == 0
