import re
from collections import defaultdict

import pytest

from stallwise.functions.columns import EMAIL_PATTERN, PASSWORD_PATTERN
from stallwise.operators.claims import accept_first
from stallwise.plans import registrations
from stallwise.sources.tables import ShopTables


def one_by_one(t):
    """The registrations decided in a loop, as a single process would."""
    taken = defaultdict(set)
    for table, group in ((t.client, "client"), (t.personal, "staff")):
        taken[group] |= {r.email for r in table.collect()}
    taken["ssn"] |= {r.ssn for r in t.personal.collect()}
    taken["store_email"] |= {r.store_email for r in t.store.collect()}
    stores = {r.store_id for r in t.store.collect()}
    java = lambda pattern, value: re.match(pattern.replace(r"\z", r"\Z").replace(r"\d", "[0-9]"), value or "") is not None
    forms = [f for f in t["form"].collect() if f.kind in registrations.KINDS]
    out = {}
    for f in sorted(forms, key=lambda f: (f.submitted_at, f.form_id)):
        staff = f.kind != "client"
        ok = java(PASSWORD_PATTERN.replace(r"A-Za-z\d@", "A-Za-z0-9@"), f.password) and (f.kind == "employee" or f.password == f.confirm_password)
        ok = ok and f.first_name and f.last_name and java(EMAIL_PATTERN, f.email) and (not staff or java(r"^[0-9]{13}\z", f.ssn))
        if f.kind == "employee":
            ok = ok and f.date_of_hire and f.store_id in stores
        if f.kind == "store":
            ok = ok and f.store_name and f.store_address and f.date_of_founding and f.signature and java(EMAIL_PATTERN, f.store_email)
        keys = [("staff" if staff else "client", f.email, "email")]
        keys += [("ssn", f.ssn, "ssn")] if staff else []
        keys += [("store_email", f.store_email, "store_email")] if f.kind == "store" else []
        reason = "invalid" if not ok else next((name for group, value, name in keys if value in taken[group]), None)
        if reason is None:
            for group, value, _ in keys:
                taken[group].add(value)
        out[f.form_id] = (f.kind, reason is None, reason)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_decides_like_one_by_one(spark, data_dir, folder):
    t = ShopTables(spark, f"{data_dir}/{folder}")
    got = {r.form_id: (r.kind, r.accepted, r.reason) for r in registrations.accept_registrations(spark, t).collect()}
    assert got == one_by_one(t)
    assert {"invalid", "email", None} <= {reason for _, _, reason in got.values()}


def test_refused_claims_free_their_keys(spark):
    """1 has a; 2 wants a and b, so it is refused and b goes to 3; 3 keeps c from 4, and 4 leaves d to 5."""
    claims = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (4, "d"), (5, "d"), (6, "d")]
    df = spark.createDataFrame([(i, i, k) for i, k in claims], "id long, place long, key string")
    assert {r.id for r in accept_first(df).collect()} == {1, 3, 5}
    assert accept_first(df.limit(0)).count() == 0


def test_passwords_are_checked_but_not_returned(spark, sf001):
    checked = registrations.password_policy_check(spark, sf001)
    assert checked.columns == ["form_id", "kind", "ok", "reason"]
    assert {r.reason for r in checked.select("reason").distinct().collect()} == {None, "missing", "policy", "confirmation"}
