"""Registrations of clients, employees and stores, decided in the order they were sent.

The shop checks one registration against the stored accounts and then stores it,
so of two that claim one e-mail address the earlier wins, and a refused one
blocks nobody. Here the whole batch is decided at once with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.columns import PASSWORD_PATTERN, SSN_PATTERN, blank
from stallwise.operators.claims import accept_first
from stallwise.plans.quality import email_valid
from stallwise.session import materialised
from stallwise.sources.tables import ShopTables, shop_tables

KINDS = ["client", "employee", "store"]
#: What a registration must have to itself, in the order in which the shop looks.
CLAIMS = ["email", "ssn", "store_email"]


def password_problem(password: str = "password", confirmation: str = "confirm_password") -> F.Column:
    """Why a submitted password is refused, else null: ``missing``, ``policy`` (8 or more characters with a lower-case
    and an upper-case letter, a digit and one of @$!%*?&, nothing else) or ``confirmation``. Employees are registered
    by the owner, whose form has no second field to compare with."""
    confirmed = (F.col("kind") == "employee") | F.col(password).eqNullSafe(F.col(confirmation))
    return (F.when(blank(password), "missing").when(~F.col(password).rlike(PASSWORD_PATTERN), "policy")
            .when(~confirmed, "confirmation"))


def password_policy_check(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """form_id, kind, ok, reason: every submitted registration's password; the password itself is not returned."""
    forms = shop_tables(spark, source)["form"].filter(F.col("kind").isin(KINDS))
    return forms.select("form_id", "kind", password_problem().alias("reason")).select("form_id", "kind", F.col("reason").isNull().alias("ok"), "reason")


def _is_invalid(kind: F.Column) -> F.Column:
    """Whether a registration fails on its own, whoever else is registered. ``_store`` tells that its store exists."""
    staff = kind.isin("employee", "store")
    missing = blank("first_name") | blank("last_name") | blank("email") | (staff & blank("ssn"))
    employee = F.col("date_of_hire").isNull() | F.col("_store").isNull()
    store = (blank("store_name") | blank("store_address") | F.col("date_of_founding").isNull() | blank("signature")
             | ~email_valid(F.col("store_email")))
    return (password_problem().isNotNull() | missing | ~email_valid(F.col("email"))
            | (staff & ~F.coalesce(F.col("ssn").rlike(SSN_PATTERN), F.lit(False)))
            | ((kind == "employee") & employee) | ((kind == "store") & store))


def decide_registrations(t: ShopTables, forms: DataFrame) -> DataFrame:
    """(form_id, kind, accepted, reason) of submitted registrations.

    ``reason`` is ``invalid``, or the first of ``email``, ``ssn`` and ``store_email`` that somebody stored or accepted
    earlier already has. Clients share addresses with clients only, staff and store owners with staff only."""
    kind = F.col("kind")
    checked = materialised(
        forms.join(t.store.select("store_id", F.lit(True).alias("_store")).distinct(), "store_id", "left")
        .select("form_id", "kind", F.struct("submitted_at", "form_id").alias("place"), _is_invalid(kind).alias("invalid"),
                "email", F.when(kind != "client", F.col("ssn")).alias("ssn"),
                F.when(kind == "store", F.col("store_email")).alias("store_email")))
    group = F.when(kind == "client", "client").otherwise("staff")
    wanted = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), F.concat_ws(":", group if c == "email" else F.lit("any"), F.lit(c)).alias("of"),
                                          F.col(c).alias("value")) for i, c in enumerate(CLAIMS)])).alias("c")
    claims = (checked.filter("not invalid").select(F.col("form_id").alias("id"), "place", wanted)
              .filter("c.value is not null").select("id", "place", "c.at", F.struct("c.of", "c.value").alias("key")))
    stored = [t.client.select(F.lit("client:email").alias("of"), F.col("email").alias("value")),
              t.personal.select(F.lit("staff:email"), "email"), t.personal.select(F.lit("any:ssn"), "ssn"),
              t.store.select(F.lit("any:store_email"), "store_email")]
    taken = stored[0].union(stored[1]).union(stored[2]).union(stored[3]).select(F.struct("of", "value").alias("key")).distinct()
    claims = materialised(claims.join(taken.withColumn("stored", F.lit(True)), "key", "left"))
    blocked = claims.filter("stored").select("id").distinct()
    accepted = materialised(accept_first(claims.join(blocked, "id", "left_anti")))

    holders = accepted.select("key", F.col("place").alias("held_since"))  # one per key
    conflicts = (claims.join(holders, "key", "left").filter("stored or held_since < place")
                 .groupBy(F.col("id").alias("form_id")).agg(F.min("at").alias("conflict")))
    reason = F.when(F.col("invalid"), "invalid").otherwise(F.get(F.array(*map(F.lit, CLAIMS)), F.col("conflict")))
    return (checked.join(conflicts, "form_id", "left").withColumn("reason", reason)
            .select("form_id", "kind", F.col("reason").isNull().alias("accepted"), "reason"))


def accept_registrations(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Every submitted registration, accepted or refused with the reason."""
    t = shop_tables(spark, source)
    return decide_registrations(t, t["form"].filter(F.col("kind").isin(KINDS)))
