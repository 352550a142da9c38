"""Collocations, quality rules and the prefix trie against plain versions of the same definitions."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stallwise.llm import phrases, rules
from stallwise.llm.prefix_trie import prefix_trie

WORD = r"[^\x20\x09-\x0D]+"


def plain_collocations(rows, min_count):
    counts, totals = {}, Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                found.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:i + size] for p, a in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                   if a * 100 >= 80 * found[p[i:i + size]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(scored), 1)]
    return sorted(out)


def made_up_texts():
    """Texts made for the test: fixed phrases among changing words, odd spacing, nulls."""
    rows = [(None, "en"), ("", None), ("  \t ", "de"), ("Ünder the\tsea  LEVEL " * 40, None), ("a " * 300, "en")]
    for i in range(60):
        rows.append((f"New York city{i % 3}. In spite  of {i}, in spite\tof\nNEW YORK; to be or not to be {'x' * (i % 5)}", "en" if i % 4 else "de"))
    return rows


def test_collocations_equal_plain_counting(spark):
    rows = made_up_texts()
    df = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    got = sorted(tuple(r) for r in phrases.collocations(df, min_count=10).collect())
    assert got == plain_collocations(rows, 10)
    assert {r[0] for r in got} == {"en", "de", "und"}


def test_full_bit_table_changes_no_result(spark, monkeypatch):
    df = spark.createDataFrame(made_up_texts(), "text string, lang string")
    monkeypatch.setattr(phrases, "FILTER_BITS", 12)
    monkeypatch.setattr(phrases, "PENDING_ROWS", 80)
    got = sorted(tuple(r) for r in phrases.collocations(df, min_count=10).collect())
    assert got == plain_collocations(made_up_texts(), 10)


def test_few_tasks_send_the_same_phrase(spark):
    """However many tasks hold a phrase, only those with texts of one part send a place where it occurs."""
    rows = [(f"the old harbour master number{i}", "en", i * 7919) for i in range(512)]
    source = spark.createDataFrame(rows, "text string, lang string, text_key long").repartition(64)
    runs = phrases._frequent_runs(source, 30, (0, 1))
    assert sorted(r.n for r in runs.collect()) == [512] * 4 + [512 * 5]
    found = phrases._occurrences(source, runs).join(runs, ["fingerprint", "check"]).groupBy("fingerprint").count().collect()
    assert len(found) == 5 and max(r["count"] for r in found) <= 2


def test_collocations_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_text_measures(spark):
    texts = ["", " \n ", "a b c a b c x", "a a a a", "one two\none two\n\n\none two ", "é# $5 | x\x0by", "a b", "w " * 5000, "a b c d\ta b c"]
    text = F.col("text")
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", rules.n_words(text), rules.word_chars(text), rules.n_symbols(text), rules.n_dup_lines(text), rules.n_repeat_words(text))
    for t, *measures in got.collect():
        words = re.findall(WORD, t)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(runs)
        lines = [line for line in t.split("\n") if re.search(WORD, line)]
        assert measures == [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)),
                            len({i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)})]


def test_cascade_keeps_what_no_rule_rejects(spark):
    df = spark.range(500).select("id", F.lit("kept").alias("Rejected_By"), F.when(F.col("id") % 7 > 0, F.col("id")).alias("n"))
    tests = {"odd": F.col("n") % 2 == 1, "large": F.col("n") > 400, "never": F.lit(None).cast("boolean")}
    judged = rules.judge_texts(df, tests, sample_rows=100)
    assert judged.columns == ["id", "n", "rejected_by"]
    assert {r.id for r in judged.filter("rejected_by is null").collect()} == {i for i in range(500) if i % 7 == 0 or (i % 2 == 0 and i <= 400)}
    assert rules.judge_texts(df.limit(0), tests).count() == 0


def test_rule_order_prefers_rejections_per_second(spark):
    sample = spark.range(4000).cache()
    slow = F.aggregate(F.sequence(F.lit(1), F.lit(3000)), F.lit(0), lambda a, x: a + x % 7) + F.col("id") % 2 > 0
    order = rules.cheapest_order(sample, {"slow": slow, "none": F.lit(False), "cheap": F.col("id") % 2 == 0})
    assert order[0] == "cheap" and order[1] == "slow"


def test_default_rules_reject_junk(spark):
    prose = " ".join(f"word{i} runs over field{i}" for i in range(40))
    rows = [(1, prose), (2, prose.upper()), (3, "buy now " * 100), (4, None), (5, prose.replace(" ", " *** "))]
    judged = rules.judge_texts(spark.createDataFrame(rows, "doc_id int, text string"))
    assert [r.doc_id for r in judged.filter("rejected_by is null").collect()] == [1]


def plain_trie(conversations):
    members = {}
    for conv_id in sorted(conversations):
        said = tuple(conversations[conv_id])
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append((conv_id, depth == len(said)))
    below = {}
    for node in members:
        if node:
            below.setdefault(node[:-1], []).append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        inside, children = members[node], below.get(node, [])
        words = len(re.findall(WORD, node[-1][1])) if node else 0
        out[node] = (inside[0][0], len(node), members[node[:-1]][0][0] if node else None, len(inside), len(children),
                     sum(out[c][5] for c in children) or 1, (len(inside) - 1) * words + sum(out[c][6] for c in children),
                     ",".join(str(c) for c, ends in inside if ends))
    return sorted(out.values(), key=str)


@pytest.mark.parametrize("shard_turns", [10, 60, 100_000])
def test_trie_equals_plain_version(spark, shard_turns):
    """A third of the conversations are copies of one, so shards are cut inside the group."""
    said = {i: [("user", f"question {i % k}") for k in range(1, 1 + i % 6)] for i in range(100)}
    said |= {i: [("user", "hello there"), ("assistant", "hi you all")] for i in range(100, 160)}
    said |= {200: [], 201: [("", "")] * 30, 202: [("a", "b:c")], 203: [("a:b", "c")]}
    rows = [(c, t if t else None, role or None, text or None) for c, turns in said.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's")], "conv_id long, turn int, role string, text string").repartition(7)
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    expected = spark.createDataFrame(plain_trie(said), "a long, b long, c long, d long, e long, f long, g long, ends string")
    got = prefix_trie(turns, ids, shard_turns)
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == \
        sorted(map(str, (tuple(r) for r in expected.withColumn("ends", F.sha2("ends", 256)).collect())))


def test_trie_of_nothing(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
