"""Accounts and staff: one user list, login identity by e-mail, staff roles,
staff listings and e-mail conflicts.

Client ids are numbers and staff ids are text; they never merge, so every
account carries its kind next to its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.columns import rows
from stallwise.sources.schemas import ADMIN_ID
from stallwise.sources.tables import ShopTables, shop_tables

ATTEMPT_ACTIONS = ("REGISTER_ATTEMPT", "CLIENT_REGISTER_ATTEMPT")


def distinct_log_rows(audit: DataFrame) -> DataFrame:
    """Each log_id once: repeated deliveries are identical copies. Filter and
    project before calling this so the de-duplicating shuffle moves few bytes."""
    return audit.dropDuplicates(["log_id"])


def attempt_email(action: Column, details: Column) -> Column:
    """E-mail named by a registration attempt's details: between
    'Registration attempt for ' and the last ' as ', or after
    'Client registration attempt for '; null when the text has another shape."""
    staff_form = F.regexp_extract(details, r"(?s)^Registration attempt for (.*) as ", 1)
    client_form = F.regexp_extract(details, r"(?s)^Client registration attempt for (.*)$", 1)
    return (F.when((action == "REGISTER_ATTEMPT") & details.rlike(r"(?s)^Registration attempt for .* as "),
                   staff_form)
            .when((action == "CLIENT_REGISTER_ATTEMPT") & details.startswith("Client registration attempt for "),
                  client_form))


def registration_attempts(audit: DataFrame) -> DataFrame:
    """(log_id, email, attempt_at) of every registration attempt, each once."""
    return (distinct_log_rows(audit.filter(F.col("action").isin(*ATTEMPT_ACTIONS))
                              .select("log_id", "action", "details", "created_at"))
            .select("log_id", attempt_email(F.col("action"), F.col("details")).alias("email"),
                    F.col("created_at").alias("attempt_at")))


def boss_ids(t: ShopTables) -> DataFrame:
    """Ids of persons holding a BOSS permission row, each once."""
    return t.permissions.filter(F.col("type") == "BOSS").select(F.col("personal_id").alias("id")).distinct()


def all_users(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Every account once: clients (role 'client') and staff (admin,
    store_owner when holding a BOSS row, else store_employee)."""
    t = shop_tables(spark, source)
    clients = t.client.select(F.lit("client").alias("user_kind"), F.col("client_id").cast("string").alias("user_id"),
                              "first_name", "last_name", "email", F.lit("client").alias("role"))
    bosses = boss_ids(t).withColumn("is_boss", F.lit(True))
    role = (F.when(F.col("id") == ADMIN_ID, "admin")
            .when(F.col("is_boss").isNotNull(), "store_owner").otherwise("store_employee"))
    staff = (t.personal.select("id", "first_name", "last_name", "email").join(bosses, "id", "left")
             .select(F.lit("staff").alias("user_kind"), F.col("id").alias("user_id"), "first_name", "last_name",
                     "email", role.alias("role")))
    return clients.unionByName(staff)


def login_identity(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """For every e-mail on file (exact text), the account a login reaches: the
    admin, else the smallest client id, else the smallest staff id."""
    t = shop_tables(spark, source)
    staff = t.personal.select("email", F.when(F.col("id") == ADMIN_ID, 0).otherwise(2).alias("rank"),
                              F.lit(None).cast("bigint").alias("num"), F.col("id").alias("txt"))
    clients = t.client.select("email", F.lit(1).alias("rank"), F.col("client_id").alias("num"),
                              F.lit(None).cast("string").alias("txt"))
    best = (staff.unionByName(clients).filter(F.col("email").isNotNull())
            .groupBy("email").agg(F.min(F.struct("rank", "num", "txt")).alias("w")))
    kind = F.when(F.col("w.rank") == 0, "admin").when(F.col("w.rank") == 1, "client").otherwise("staff")
    account = F.when(F.col("w.rank") == 1, F.col("w.num").cast("string")).otherwise(F.col("w.txt"))
    return best.select("email", kind.alias("account_kind"), account.alias("account_id"))


def email_conflicts(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Registration attempts whose e-mail was already taken when the attempt
    came: by a staff member (always) or by a client registered before it."""
    t = shop_tables(spark, source)
    staff = t.personal.select("email").distinct().withColumn("staff", F.lit(True))
    clients = t.client.groupBy("email").agg(F.min("created_at").alias("first_client_at"))
    taken = (F.when(F.col("staff").isNotNull(), "staff")
             .when(F.col("first_client_at") < F.col("attempt_at"), "client"))
    return (registration_attempts(t.audit_log).filter(F.col("email").isNotNull())
            .join(staff, "email", "left").join(clients, "email", "left")
            .select("log_id", "email", "attempt_at", taken.alias("taken_by"))
            .filter(F.col("taken_by").isNotNull()))


def _person_flags(t: ShopTables) -> DataFrame:
    return (t.permissions.groupBy(F.col("personal_id").alias("id"))
            .agg(F.max((F.col("type") == "BOSS").cast("int")).alias("boss"), rows().alias("perm_rows")))


def staff_profile(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Every staff member but the admin: owner or employee, and their store
    (the id's first three characters)."""
    t = shop_tables(spark, source)
    return (t.personal.filter(F.col("id") != ADMIN_ID).select("id", "first_name", "last_name", "email")
            .join(_person_flags(t), "id", "left")
            .select("id", "first_name", "last_name", "email",
                    F.when(F.col("boss") == 1, "owner").otherwise("employee").alias("staff_type"),
                    F.left("id", F.lit(3)).alias("store_id")))


def personal_with_role(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Staff with one role word: BOSS, EMPLOYEE (any other permission row) or
    PERSONAL (none)."""
    t = shop_tables(spark, source)
    role = (F.when(F.col("boss") == 1, "BOSS").when(F.col("perm_rows") > 0, "EMPLOYEE").otherwise("PERSONAL"))
    return (t.personal.select("id", "first_name", "last_name").join(_person_flags(t), "id", "left")
            .select("id", "first_name", "last_name", role.alias("role")))


def permissions_named(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Permission rows with the person's name where the person still exists."""
    t = shop_tables(spark, source)
    person = t.personal.select(F.col("id").alias("personal_id"), "first_name", "last_name")
    return (t.permissions.select("permission_id", "personal_id", "type", "authorisation")
            .join(person, "personal_id", "left")
            .select("permission_id", "personal_id", "type", "authorisation", "first_name", "last_name"))


def staff_roles(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Every staff member's distinct permission types (sorted) and whether one
    is MANAGER."""
    t = shop_tables(spark, source)
    types = (t.permissions.filter(F.col("type").isNotNull())
             .select(F.col("personal_id").alias("id"), "type").distinct()
             .groupBy("id").agg(F.array_sort(F.collect_list("type")).alias("types")))
    return (t.personal.select("id").join(types, "id", "left")
            .select("id", F.coalesce("types", F.array().cast("array<string>")).alias("types"))
            .withColumn("is_manager", F.array_contains("types", "MANAGER")))


def store_employees(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Staff of every store with each of their permission rows (a person with
    none appears once with null permission columns)."""
    t = shop_tables(spark, source)
    perms = t.permissions.select(F.col("personal_id").alias("id"), "permission_id", "type", "authorisation")
    return (t.personal.filter(F.col("id") != ADMIN_ID).select("id", "first_name", "last_name", "email")
            .join(perms, "id", "left")
            .select(F.left("id", F.lit(3)).alias("store_id"), "id", "first_name", "last_name", "email",
                    "permission_id", "type", "authorisation"))


def first_store_of_person(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """The store every staff member works in (the first three characters of
    the staff id), the store an owner's pages open with; the admin has none."""
    t = shop_tables(spark, source)
    return (t.personal.filter(F.col("id") != ADMIN_ID)
            .select(F.col("id").alias("personal_id"), F.left("id", F.lit(3)).alias("store_id")))


def normalised_email(c: Column) -> Column:
    """E-mail without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def duplicate_client_emails(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Client accounts sharing an e-mail once case and surrounding spaces are
    ignored: likely repeat registrations."""
    t = shop_tables(spark, source)
    return (t.client.select("client_id", normalised_email(F.col("email")).alias("email_norm"))
            .groupBy("email_norm")
            .agg(rows().alias("clients"), F.array_sort(F.collect_list("client_id")).alias("client_ids"))
            .filter(F.col("clients") >= 2))


def employee_activity(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Audited actions of each staff member: count and latest time per action."""
    t = shop_tables(spark, source)
    staff = t.personal.select(F.col("id").alias("user_id"))
    logs = distinct_log_rows(t.audit_log.filter(F.col("user_id").isNotNull())
                             .select("log_id", "user_id", "action", "created_at"))
    return (logs.join(staff, "user_id", "left_semi")
            .groupBy("user_id", "action").agg(rows().alias("n"), F.max("created_at").alias("last_at")))


# SQL (DuckDB dialect) stating what each query returns; the tests compare the queries with it.

_BOSS_SQL = "SELECT DISTINCT personal_id FROM permissions WHERE type = 'BOSS'"

ALL_USERS_SQL = f"""
SELECT 'client' AS user_kind, CAST(client_id AS VARCHAR) AS user_id, first_name, last_name, email, 'client' AS role
FROM client
UNION ALL
SELECT 'staff', p.id, p.first_name, p.last_name, p.email,
       CASE WHEN p.id = '000000' THEN 'admin' WHEN b.personal_id IS NOT NULL THEN 'store_owner'
            ELSE 'store_employee' END
FROM personal p LEFT JOIN ({_BOSS_SQL}) b ON b.personal_id = p.id
"""

LOGIN_IDENTITY_SQL = """
WITH e AS (SELECT email FROM client WHERE email IS NOT NULL UNION SELECT email FROM personal WHERE email IS NOT NULL)
SELECT e.email,
  CASE WHEN EXISTS (SELECT 1 FROM personal p WHERE p.id = '000000' AND p.email = e.email) THEN 'admin'
       WHEN EXISTS (SELECT 1 FROM client c WHERE c.email = e.email) THEN 'client' ELSE 'staff' END AS account_kind,
  CASE WHEN EXISTS (SELECT 1 FROM personal p WHERE p.id = '000000' AND p.email = e.email) THEN '000000'
       WHEN EXISTS (SELECT 1 FROM client c WHERE c.email = e.email)
         THEN (SELECT CAST(min(client_id) AS VARCHAR) FROM client c WHERE c.email = e.email)
       ELSE (SELECT min(id) FROM personal p WHERE p.email = e.email) END AS account_id
FROM e
"""

_ATTEMPTS_SQL = """
SELECT log_id,
  CASE WHEN action = 'REGISTER_ATTEMPT' AND regexp_matches(details, '^Registration attempt for .* as ', 's')
         THEN regexp_extract(details, '^Registration attempt for (.*) as ', 1, 's')
       WHEN action = 'CLIENT_REGISTER_ATTEMPT' AND starts_with(details, 'Client registration attempt for ')
         THEN substr(details, length('Client registration attempt for ') + 1) END AS email,
  created_at AS attempt_at
FROM (SELECT DISTINCT log_id, action, details, created_at FROM audit_log
      WHERE action IN ('REGISTER_ATTEMPT', 'CLIENT_REGISTER_ATTEMPT')) a
"""

EMAIL_CONFLICTS_SQL = f"""
SELECT a.log_id, a.email, a.attempt_at,
  CASE WHEN EXISTS (SELECT 1 FROM personal p WHERE p.email = a.email) THEN 'staff' ELSE 'client' END AS taken_by
FROM ({_ATTEMPTS_SQL}) a
WHERE a.email IS NOT NULL AND (EXISTS (SELECT 1 FROM personal p WHERE p.email = a.email)
   OR EXISTS (SELECT 1 FROM client c WHERE c.email = a.email AND c.created_at < a.attempt_at))
"""

STAFF_PROFILE_SQL = f"""
SELECT p.id, p.first_name, p.last_name, p.email,
       CASE WHEN b.personal_id IS NOT NULL THEN 'owner' ELSE 'employee' END AS staff_type, substr(p.id, 1, 3) AS store_id
FROM personal p LEFT JOIN ({_BOSS_SQL}) b ON b.personal_id = p.id WHERE p.id <> '000000'
"""

PERSONAL_WITH_ROLE_SQL = f"""
SELECT p.id, p.first_name, p.last_name,
  CASE WHEN b.personal_id IS NOT NULL THEN 'BOSS'
       WHEN EXISTS (SELECT 1 FROM permissions m WHERE m.personal_id = p.id) THEN 'EMPLOYEE' ELSE 'PERSONAL' END AS role
FROM personal p LEFT JOIN ({_BOSS_SQL}) b ON b.personal_id = p.id
"""

PERMISSIONS_NAMED_SQL = """
SELECT m.permission_id, m.personal_id, m.type, m.authorisation, p.first_name, p.last_name
FROM permissions m LEFT JOIN personal p ON p.id = m.personal_id
"""

STAFF_ROLES_SQL = """
SELECT p.id, coalesce(t.types, CAST([] AS VARCHAR[])) AS types,
       coalesce(list_contains(t.types, 'MANAGER'), false) AS is_manager
FROM personal p LEFT JOIN (SELECT personal_id, list_sort(list(DISTINCT type)) AS types FROM permissions
                           WHERE type IS NOT NULL GROUP BY personal_id) t ON t.personal_id = p.id
"""

STORE_EMPLOYEES_SQL = """
SELECT substr(p.id, 1, 3) AS store_id, p.id, p.first_name, p.last_name, p.email, m.permission_id, m.type,
       m.authorisation
FROM personal p LEFT JOIN permissions m ON m.personal_id = p.id WHERE p.id <> '000000'
"""

FIRST_STORE_OF_PERSON_SQL = """
SELECT id AS personal_id, substr(id, 1, 3) AS store_id FROM personal WHERE id <> '000000'
"""

DUPLICATE_CLIENT_EMAILS_SQL = """
SELECT email_norm, count(*) AS clients, list_sort(list(client_id)) AS client_ids
FROM (SELECT client_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_norm FROM client) c
GROUP BY email_norm HAVING count(*) >= 2
"""

EMPLOYEE_ACTIVITY_SQL = """
SELECT user_id, action, count(*) AS n, max(created_at) AS last_at
FROM (SELECT DISTINCT log_id, user_id, action, created_at FROM audit_log) a
WHERE user_id IN (SELECT id FROM personal) GROUP BY user_id, action
"""
