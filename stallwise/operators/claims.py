"""First come, first served over unique keys, decided for a whole batch at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallwise.session import materialised


def accept_first(claims: DataFrame) -> DataFrame:
    """The ids that get all keys they ask for when they are served one after another.

    ``claims`` holds (id, place, key): one row per key that an id asks for, ``place`` being its place in the queue
    (any type that sorts, unique per id). An id is accepted when no accepted id before it holds one of its keys;
    a refused one leaves its keys to those behind it. Returns (id, place, key) of the accepted ids.

    Each round accepts every id that is first in all of its queues and refuses all others that ask for a key of
    theirs, so a key that everybody wants is settled in one round. The number of rounds is the length of the longest
    chain in which each id waits for the one before on another key; every round works only on what is still open."""
    open_claims = materialised(claims.select("id", "place", "key"))
    accepted = open_claims.limit(0)
    while not open_claims.isEmpty():
        heads = open_claims.groupBy("key").agg(F.min("place").alias("head"))
        served = (open_claims.join(heads, "key").groupBy("id").agg(F.bool_and(F.col("place") == F.col("head")).alias("first"))
                  .filter("first").select("id"))
        won = materialised(open_claims.join(served, "id", "left_semi"))
        accepted = accepted.union(won)
        refused = open_claims.join(won.select("key").distinct(), "key", "left_semi").select("id").distinct()
        open_claims = materialised(open_claims.join(refused, "id", "left_anti"))
    return accepted
