from pyspark.sql import functions as F

from stallwise.operators.ranking import global_rank
from stallwise.plans import submissions
from stallwise.sources.versions import TableStore


def test_ranks_of_a_million_rows_do_not_repeat(spark):
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("v"), "id", F.md5(F.col("id").cast("string")).alias("more"))
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = global_rank(rows, [F.col("v").asc(), F.col("id").asc()]).agg(
            F.min("rank"), F.max("rank"), F.countDistinct("rank"), F.count("*")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    assert tuple(found) == (1, 1_000_000, 1_000_000, 1_000_000)


def test_published_rows_join_the_stored_ones(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish("note", spark.createDataFrame([(1, "old")], "id long, text string"))
    rejected = spark.createDataFrame([(9, "no text")], "id long, reason string")
    new = {"accepted": rejected, "note": spark.createDataFrame([("new", 2)], "text string, id long"), "rejected": rejected}
    submissions.publish(new, scratch, spark, "add_notes")
    assert sorted(map(tuple, store.read("note").collect())) == [(1, "old"), (2, "new")]
    assert store.read("add_notes_quarantine").count() == 1
    submissions.publish({"note": rejected}, scratch, spark, "replace_notes", replaced=("note",))
    assert [r.id for r in store.read("note").collect()] == [9]
