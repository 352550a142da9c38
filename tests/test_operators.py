import datetime as dt

from pyspark.sql import functions as F

from stallwise.functions.columns import code_number, like_contains_ascii_ci, or_default, zero_pad
from stallwise.operators.ranking import top_n_per_group
from stallwise.operators.timejoin import earliest_within, sessions

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_sessions_cross_midnight_and_split_on_gaps(spark):
    rows = [("u1", ts(2025, 1, 1, 23, 50), 1), ("u1", ts(2025, 1, 2, 0, 10), 2), ("u1", ts(2025, 1, 2, 0, 40), 3),
            ("u1", ts(2025, 1, 2, 1, 11), 4), ("u1", ts(2025, 1, 2, 1, 11), 5), ("u2", ts(2025, 1, 1, 10, 0), 6),
            ("u1", ts(2025, 1, 2, 23, 59), 7), ("u1", ts(2025, 1, 3, 0, 29), 8), ("u1", ts(2025, 1, 3, 0, 59), 9)]
    df = spark.createDataFrame(rows, "user string, at timestamp, id long")
    got = sorted((r["user"], r["session_start"].astimezone(UTC), r["session_end"].astimezone(UTC), r["events"])
                 for r in sessions(df, "user", "at", "id", 30).collect())
    assert got == [("u1", ts(2025, 1, 1, 23, 50), ts(2025, 1, 2, 0, 40), 3),
                   ("u1", ts(2025, 1, 2, 1, 11), ts(2025, 1, 2, 1, 11), 2),
                   ("u1", ts(2025, 1, 2, 23, 59), ts(2025, 1, 3, 0, 59), 3),
                   ("u2", ts(2025, 1, 1, 10, 0), ts(2025, 1, 1, 10, 0), 1)]


def test_earliest_within_is_inclusive_at_the_limit(spark):
    base = ts(2025, 3, 1, 12, 0, 0)
    left = spark.createDataFrame([(1, "a", base), (2, "b", base), (3, "c", base), (4, "d", base)],
                                 "id long, k string, at timestamp")
    right = spark.createDataFrame([("a", base + dt.timedelta(seconds=30)), ("b", base + dt.timedelta(seconds=31)),
                                   ("c", base - dt.timedelta(seconds=1)), ("c", base + dt.timedelta(seconds=29)),
                                   ("c", base + dt.timedelta(seconds=3))], "k string, t timestamp")
    got = {r["id"]: r["hit"] for r in earliest_within(left, right, "k", "at", "t", 30, "id", "hit").collect()}
    assert got[1].astimezone(UTC) == base + dt.timedelta(seconds=30)
    assert got[2] is None and got[4] is None
    assert got[3].astimezone(UTC) == base + dt.timedelta(seconds=3)


def test_like_terms_with_wildcards_backslash_and_non_ascii(spark):
    # Made-up product texts for the test.
    texts = ["Blue MUG bowl", "mugxbowl", "100% wool", "a_b", "ab", "C:\\path", "ÉTÉ", "été", "Été"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")

    def hits(term):
        return [r["d"] for r in df.filter(like_contains_ascii_ci("d", term)).collect()]

    assert hits("mug%b_wl") == ["Blue MUG bowl", "mugxbowl"]
    assert hits("%") == texts
    assert hits("a_b") == ["a_b"]
    assert hits("\\p") == ["C:\\path"]
    assert hits("ÉT") == ["ÉTÉ", "Été"]
    assert hits("éT") == ["été"]
    assert hits("été") == ["été"]


def test_column_helpers(spark):
    df = spark.createDataFrame([("0011234", 7, "", 0), ("001x", 123456, None, 5), ("00", 12, "x", None)],
                               "code string, n long, s string, q int")
    got = df.select(code_number("code").alias("num"), zero_pad("n", 5).alias("pad"),
                    or_default("s", "dflt").alias("s2"), or_default("q", F.lit(1)).alias("q2")).collect()
    assert [tuple(r) for r in got] == [(1234, "00007", "dflt", 1), (0, "123456", "dflt", 5), (0, "00012", "x", 1)]


def test_defaults_replace_numbers_of_value_zero_but_no_text(spark):
    df = spark.sql("SELECT '0' AS text, CAST(0 AS DECIMAL(10,2)) AS zero, CAST(0.5 AS DECIMAL(10,2)) AS half, DATE'2024-01-01' AS day")
    got = df.select(*[or_default(c, F.lit(None)).alias(c) for c in df.columns]).first()
    assert (got.text, got.zero, str(got.half), str(got.day)) == ("0", None, "0.50", "2024-01-01")


def test_top_n_per_group_with_a_hot_group(spark):
    rows = [("hot", i % 97, f"p{i:05d}") for i in range(5000)] + [("cold", 1, "x"), ("cold", 2, "y")]
    df = spark.createDataFrame(rows, "g string, v int, code string").repartition(7)
    got = [(r["g"], r["rank"], r["code"]) for r in
           top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("code").asc()], 3).orderBy("g", "rank").collect()]
    want_hot = sorted((r for r in rows if r[0] == "hot"), key=lambda r: (-r[1], r[2]))[:3]
    assert got == [("cold", 1, "y"), ("cold", 2, "x")] + [("hot", i + 1, r[2]) for i, r in enumerate(want_hot)]
