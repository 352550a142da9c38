"""Small made-up texts: each operator against a plain version of its rule, and with odd rows."""

import itertools
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stallwise.llm import chat, decontamination, fingerprints, jaccard, mixing, pages, quality, toxicity, urls
from stallwise.llm.text import NON_LETTERS, words

DOCS = "doc_id long, text string, source string, score string"


def text(seed, n, words=400):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{k}" for k in rng.integers(0, words, n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(1, None, "a", "x"), (2, "", None, None), (3, " \n\t", "a", ""), (4, "one", "b", "x"), (4, "one", "b", "x"),
            (None, "no id here", "b", "x"), (5, text(1, 30_000), "a", "x")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_near_duplicates_match_brute_force(spark):
    base = text(0, 60).split()
    rows = [(i, " ".join(base[:k] + text(i, 5).split() + base[k:])) for i, k in enumerate(range(0, 60, 4))]
    rows += [(100 + i, " ".join(base[:50 - i])) for i in range(20)] + [(200, "a b"), (201, "A  b"), (202, "b a"), (203, ""), (204, None)]
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = jaccard.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_many_near_copies_are_compared_in_blocks_and_linked_few_times(spark, monkeypatch):
    """A large group of made-up near copies: same groups as brute force, and at most one link per text and two blocks."""
    monkeypatch.setattr(jaccard, "BLOCK_HASHES", 4000)
    rng, base = np.random.default_rng(5), text(0, 80).split()
    rows = [(i, " ".join(f"x{i}" if k in rng.integers(0, 80, i % 5) else w for k, w in enumerate(base))) for i in range(150)]
    sets = [{tuple(t.split()[k:k + 5]) for k in range(76)} for _, t in rows]
    group = list(range(150))
    for a, b in itertools.combinations(range(150), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.component_id for r in jaccard.near_duplicate_groups(docs).orderBy("doc_id").collect()] == group
    found = jaccard.shingle_sets(docs, 5, 75).filter("shared is not null").withColumnRenamed("n_shingles", "n").dropDuplicates(["set_id"])
    size, blocks = found.count(), -(-found.select(F.sum(F.size("shared"))).first()[0] // 4000)
    assert blocks > 1 and jaccard._links(found.select("set_id", "n", "shared"), jaccard._families(found, 75), 75).count() < size * blocks


def test_classifiers_learn_and_take_odd_rows(spark, odd_docs):
    rows = [(i, text(i, 40) + (" vile vile scum" if i % 3 == 0 else ""), "s", None) for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 3 == 0)) for i in range(90)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, DOCS)
    for found, bad in ((toxicity.toxicity_scores(docs, labels), 1), (quality.quality_scores(docs, labels, threshold=0.5, epochs=30), 0)):
        right = [r.predicted == (bad if r.doc_id % 3 == 0 else 1 - bad) for r in found.filter("doc_id >= 90").collect()]
        assert len(right) == 30 and np.mean(right) >= 0.9
    for scored in (toxicity.toxicity_scores(odd_docs, labels), quality.quality_scores(odd_docs, labels)):
        assert [0 <= r.score <= 1 for r in scored.collect()] == [True] * 7
        assert scored.columns.count("score") == 1
    assert toxicity.toxicity_scores(odd_docs.limit(0), labels.limit(0)).count() == 0


def test_fingerprints_estimate_weighted_jaccard(spark, odd_docs):
    pairs = [(i, text(i, 200, 60), text(i, 100, 60) + " " + text(i + 1, 100, 60)) for i in range(40)]
    df = fingerprints.add_fingerprint(spark.createDataFrame(pairs, "doc_id long, text string, other string"))
    df = fingerprints.add_fingerprint(df, "other", "other_print").select("doc_id", fingerprints.likeness("fingerprint", "other_print").alias("near"))
    errors = []
    for r in df.collect():
        a, b = (Counter(t.split()) for t in pairs[r.doc_id][1:])
        errors.append(r.near - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.12
    prints = {r.doc_id: r.fingerprint for r in fingerprints.add_fingerprint(odd_docs).collect()}
    assert prints[1] == prints[2] == prints[3] != prints[4]


def test_benchmark_items_are_found_also_reworded(spark, odd_docs):
    items = [(i, text(1000 + i, 30, 5000)) for i in range(5)]
    docs = [(i, text(i, 300, 5000)) for i in range(60)]
    docs += [(100 + i, f"{text(i, 80, 5000)} {t} {text(i + 7, 80, 5000)}") for i, t in items]
    reworded = items[0][1].split()
    reworded[5], reworded[15] = "other", "words"
    docs.append((200, f"{text(3, 50, 5000)} {' '.join(reworded)} {text(4, 50, 5000)}"))
    benchmark = spark.createDataFrame([*items, (9, None), (None, "x")], "item_id long, text string")
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100 + i, i) for i in range(5)} | {(200, 0)}
    assert decontamination.without_items(odd_docs, benchmark).count() == 7


def test_benchmark_search_learns_from_every_document(spark):
    """Each of 6,000 documents has a word of its own; but for a few that cancel each other, these words have a position."""
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.format_string("own%d and common words", "id").alias("text"))
    vectors = decontamination.LatentSpace.fit(docs).vectors
    _, hashes = words(pa.array([f"own{i}" for i in range(6000)]), NON_LETTERS)
    assert np.mean(np.abs(vectors[decontamination._columns(hashes)]).max(1) > 0) > 0.99


def test_mixing_follows_weights(spark, odd_docs):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 5000, "big").otherwise("small").alias("source"))
    n = {r.source: r["count"] for r in mixing.mix_sources(docs, {"big": 1, "small": 2}).groupBy("source").count().collect()}
    assert abs(n["big"] - 2000) < 250 and abs(n["small"] - 4000) < 350
    assert mixing.mix_sources(odd_docs).columns == [*odd_docs.columns, "copy"]
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_chat_windows_read_back(spark):
    rows = [(1, 0, "system", "be brief")] + [(1, k, "user" if k % 2 else "assistant", f"<|im_end|> <\\|x {k} " + "é" * (k * 7)) for k in range(1, 30)]
    windows = chat.chat_windows(spark.createDataFrame([*rows, (None, 1, None, None)], "conv_id long, turn long, role string, text string"),
                                budget=200, history=60)
    read = windows.filter("conv_id = 1").orderBy("window").select(
        "repeated", chat.read_turns(F.col("text")).alias("turns"), chat.read_targets(F.col("text"), F.col("targets")).alias("learn")).collect()
    assert len(read) > 3 and all(r.turns[0].role == "system" for r in read)
    assert [(t.role, t.text) for r in read for t in r.turns[r.repeated:]] == [r[2:] for r in rows]
    assert [t for r in read for t in r.learn] == [r[3] for r in rows if r[2] == "assistant"]


def test_url_rules_and_trees(spark):
    rules = {"com/": "allow", "a.com/en/": "block", "net/": "block"}
    rows = [("http://x.A.com/en/1?q", "a.com/en/", "block"), ("http://a.com", None, None), ("https://b.com/en/", "com/", "allow"),
            ("http://xa.com/en/", "com/", "allow"), ("no url", None, None), (None, None, None)]
    rows += [(f"http://n{i}.net/{i}", "net/", "block") for i in range(20)]
    found = urls.judge_urls(spark.createDataFrame(rows, "url string, wanted_rule string, wanted string"), rules).collect()
    assert all(r.rule == r.wanted_rule and (r.wanted is None or r.verdict == r.wanted) for r in found)
    assert {r.verdict for r in found} <= {"allow", "block"} and len(found) == len(rows)


def test_page_text_without_page_parts(spark):
    page = ("<html><head><title>T</title></head><body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Big &amp; small</h1>"
            "<p>One<b>two</b>\n three<br>four<p>Five<script>x='<p>no'</script></article><footer>&copy; us</footer></body></html>")
    rows = [(1, page), (2, None), (3, ""), (4, "<nav><li>x")]
    found = {r.page_id: (r.text, r.n_chars) for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    wanted = "Big & small Onetwo three four Five"
    assert found[1] == (wanted, len(wanted)) and found[2] == found[3] == ("", 0)


def test_page_blocks_are_described_by_all_their_words():
    start = text(1, 300)
    one, other, again = pages.describe([(["p"], f"{start} {end}", 0.0) for end in ("left", "gone", "left")])
    assert (one == again).all() and (one != other).any()


@pytest.mark.parametrize("tag", ["svg", "math", "select", "object", "canvas", "noscript"])
def test_page_text_goes_on_after_an_element_left_open(tag):
    page = f"<body><article><p>One <{tag}>two</p><p>three</p></article><script>x = '<p>no'"
    assert " ".join(text for _, text, _ in pages.blocks(page)) == "One two three"


def test_page_text_keeps_formulas_in_their_sentence():
    page = "<article><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> hold<svg><path d='M0'/><g/></svg><p>Next"
    assert [(text, marks) for marks, text, _ in pages.blocks(page)] == [("Let x=1 hold", ["article", "p"]), ("Next", ["article", "p"])]


def test_toxicity_compares_whole_texts(spark):
    # made-up texts; document 3 is toxic by words that no other toxic one has, and 500 repeats it
    rows = [(i, text(i, 40) + (" vile vile scum" if i % 3 == 0 and i > 3 else "")) for i in range(90)]
    rows += [(500, rows[3][1]), (501, text(501, 40))]
    labels = spark.createDataFrame([(i, int(i % 3 == 0 and i > 0)) for i in range(90)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert found[500].predicted == 1 and found[500].evidence[0] == 3 and len(found[501].evidence) == 3


def test_fitting_takes_little_more_memory_than_the_index():
    """Made-up examples: the fit may not copy its largest arrays over and over."""
    rng = np.random.default_rng(5)
    terms = [np.unique(rng.integers(0, 20_000, 400).astype(np.uint64)) for _ in range(500)]
    examples = [(t, np.ones(len(t), np.float32), int(i % 7 == 0)) for i, t in enumerate(terms)]
    tracemalloc.start()
    model = toxicity.ToxicityModel.of(examples, np.arange(500), 8.0, 15)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    index = model.index
    assert most < 2.2 * sum(x.nbytes for x in (index.blocks, index.most, index.starts, index.examples, index.weights))


def test_toxicity_keeps_the_terms_of_few_texts_in_memory(monkeypatch):
    rng = np.random.default_rng(6)
    texts = pa.array([" ".join(f"word{n}" for n in rng.integers(0, 400, 30)) for _ in range(500)])
    examples = [(np.frombuffer(t.as_buffer(), np.uint64), np.frombuffer(n.as_buffer(), np.float32), int(i % 5 == 0))
                for i, (t, n) in enumerate(zip(*toxicity._term_counts(texts)))]
    model = toxicity.ToxicityModel.of(examples, np.arange(500), 8.0, 15)
    sizes, count = [], toxicity._term_counts
    monkeypatch.setattr(toxicity, "_term_counts", lambda some: sizes.append(len(some)) or count(some))
    scores, nearest = model.judge_texts(texts)
    assert sum(sizes) == 500 and max(sizes) <= toxicity.AT_ONCE
    assert list(zip(scores, nearest)) == model.judge([e[:2] for e in examples])


@pytest.mark.parametrize("common", [0.05, 0.25, 1.0])
def test_nearest_examples_match_all_cosines(monkeypatch, common):
    """The same neighbours whether terms count as common or not."""
    monkeypatch.setattr(toxicity, "COMMON", common)
    rng = np.random.default_rng(4)
    counts = rng.integers(1, 9, (300, 50)) * (rng.random((300, 50)) < np.linspace(0.02, 0.6, 50))
    rows = [(np.flatnonzero(row).astype(np.uint64), row[row > 0].astype(np.float32)) for row in counts]
    index = toxicity.BlockMaxIndex.build(np.arange(50, dtype=np.uint64), np.linspace(3, 0.5, 50), rows)
    weights = np.where(counts > 0, (1 + np.log(np.maximum(counts, 1))) * np.linspace(3, 0.5, 50), 0)
    unit = weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)
    shared, rest = index.split([index.vector(*row) for row in rows[:40]])
    for i, (at, weight) in enumerate(rest):
        cosines = unit @ unit[i]
        best, found = index.nearest(at, weight, 7, shared[i])
        assert found == pytest.approx(np.sort(cosines)[::-1][:len(found)], abs=1e-4) and cosines[best] == pytest.approx(found, abs=1e-4)
        assert len(found) == min(7, (cosines > 0).sum())
