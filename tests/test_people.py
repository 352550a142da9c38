import pytest
from pyspark.sql import functions as F

from stallwise.plans import people
from tests.oracle import assert_same

CASES = [
    (people.all_users, people.ALL_USERS_SQL),
    (people.login_identity, people.LOGIN_IDENTITY_SQL),
    (people.email_conflicts, people.EMAIL_CONFLICTS_SQL),
    (people.staff_profile, people.STAFF_PROFILE_SQL),
    (people.personal_with_role, people.PERSONAL_WITH_ROLE_SQL),
    (people.permissions_named, people.PERMISSIONS_NAMED_SQL),
    (people.store_employees, people.STORE_EMPLOYEES_SQL),
    (people.employee_activity, people.EMPLOYEE_ACTIVITY_SQL),
    (people.first_store_of_person, people.FIRST_STORE_OF_PERSON_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, fn, sql):
    for folder in (sf001, odd):
        assert_same(fn(spark, folder), folder, sql)


def test_staff_roles(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(people.staff_roles(spark, folder), folder, people.STAFF_ROLES_SQL)


def test_duplicate_client_emails(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(people.duplicate_client_emails(spark, folder), folder, people.DUPLICATE_CLIENT_EMAILS_SQL)


def test_attempt_email_shapes(spark):
    # Made-up audit details for the test.
    rows = [("REGISTER_ATTEMPT", "Registration attempt for a@b.example as client"),
            ("REGISTER_ATTEMPT", "Registration attempt for x as y@b.example as store_owner"),
            ("CLIENT_REGISTER_ATTEMPT", "Client registration attempt for Z@B.example "),
            ("REGISTER_ATTEMPT", "something else"),
            ("LOGIN_FAILED", "Registration attempt for a@b.example as client")]
    df = spark.createDataFrame(rows, "action string, details string")
    got = [r[0] for r in df.select(people.attempt_email(F.col("action"), F.col("details"))).collect()]
    assert got == ["a@b.example", "x as y@b.example", "Z@B.example ", None, None]
