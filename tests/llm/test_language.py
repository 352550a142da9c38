"""Small made-up texts: the language model against plain counting."""

from collections import Counter

import numpy as np
import pytest

from stallwise.llm import language

RNG = np.random.default_rng(1)
SEQUENCES = [np.zeros(0, np.uint64), np.array([2**64 - 1], np.uint64), np.array([0, 1, 2, 2**64 - 1], np.uint64), np.arange(5, 900, dtype=np.uint64),
             np.unique(RNG.integers(0, 2**63, 5000, np.uint64)), np.unique(RNG.integers(0, 2**12, 3000, np.uint64) ** np.uint64(4))]


@pytest.mark.parametrize("numbers", SEQUENCES, ids=len)
def test_sequences_are_read_and_searched_in_place(numbers):
    packed = language.EliasFano.of(numbers)
    places = np.arange(len(numbers))
    assert (packed.keys() == numbers).all() and (packed.at(places) == numbers).all() if len(numbers) else packed.keys().size == 0
    asked = np.concatenate([numbers, numbers + np.uint64(1), numbers - np.uint64(1), np.array([0, 7, 2**64 - 1], np.uint64)])
    where = {int(x): i for i, x in enumerate(numbers)}
    assert packed.find(asked).tolist() == [where.get(int(x), -1) for x in asked]


def test_words_are_found_below_their_context():
    keys = np.unique(np.concatenate([RNG.integers(0, 50, 2000, np.uint64) << np.uint64(8) | RNG.integers(0, 256, 2000, np.uint64)]))
    values = np.arange(1, len(keys) + 1)
    asked = np.arange(60 << 8, dtype=np.uint64)
    wanted = dict(zip(keys.tolist(), values.tolist(), strict=True))
    assert language.TrieRange.of(keys, values, 8).find(asked).tolist() == [wanted.get(k, 0) for k in asked.tolist()]


def test_scores_follow_the_counts_of_the_learned_texts(spark):
    rows = [(i, " ".join(f"w{k}" for k in RNG.integers(0, 12, RNG.integers(1, 40))), i % 5 != 1) for i in range(60)]
    rows += [(100, None, True), (101, " \t\n", None), (102, "W1", False), (103, "never seen, anywhere", False), (104, "w1 w2 w1 W2 w1 w2", True)]
    texts = {i: ["<", "<", *(t or "").lower().split(), ">"] for i, t, _ in rows}
    total = Counter()
    for i, _, learn in rows:
        w = texts[i]
        for k in range(2, len(w) if learn else 0):
            total.update([(w[k],), (w[k - 1], w[k]), (w[k - 2], w[k - 1], w[k])])
    singles = {g: n for g, n in total.items() if len(g) == 1}
    size = sum(singles.values())
    found = language.language_scores(spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(5), "learn", parts=3).collect()
    assert len(found) == len(rows)
    for r in found:
        w, base, score = texts[r.doc_id], 0.0, 0.0
        for k in range(2, len(w)):
            p = (total[(w[k],)] + 0.5) / (size + 0.5 * (len(singles) + 1))
            base += np.log10(p)
            for n in (2, 3) if k > 2 else ():
                gram = tuple(w[k - n + 1:k + 1])
                p = (total[gram] + language.PRIOR * p) / (total[gram[:-1]] + language.PRIOR)
            score += np.log10(p)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w) - 2, sum((x,) in singles for x in w[2:]), size)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score, rel=0.02)


def test_no_texts_give_no_scores(spark):
    assert language.language_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0
