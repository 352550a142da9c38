"""Quality rules for texts, applied as a cascade: a document that one rule rejects costs no further rule.

Each rule is timed on a sample and its rejections there are counted. The rule
that rejects most per second comes first, then the best one for what is left,
and so on. The order decides the cost only: a document is kept when no rule
rejects it, whatever their order.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.text import stored

SAMPLE_ROWS = 2000
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def word_chars(text: Column) -> Column:
    """Code points that belong to words."""
    return F.length(F.translate(text, " \t\n\v\f\r", "")).cast("long")


def n_symbols(text: Column) -> Column:
    return (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")


def n_lines(text: Column) -> Column:
    """Lines with a word."""
    return F.size(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return _bound(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
                  lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def n_repeat_words(text: Column, width: int = 3) -> Column:
    """Words that lie in a run of ``width`` words which the text holds more than once."""
    def runs(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(words) - width),
                           lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(width)]).alias("run"), i.alias("at")))

    def repeated(ordered: Column) -> Column:
        return F.transform(F.filter(ordered, lambda x, i: F.coalesce(x["run"] == F.get(ordered, i - 1)["run"], F.lit(False))
                                    | F.coalesce(x["run"] == F.get(ordered, i + 1)["run"], F.lit(False))), lambda x: x["at"])

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - at, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return _bound(words, lambda w: F.when(F.size(w) > width, _bound(F.sort_array(runs(w)), lambda o: _bound(F.sort_array(repeated(o)), covered)))
                  .otherwise(0)).cast("long")


def text_rules(text: Column) -> dict[str, Column]:
    """The usual rules: each is true for a text to reject."""
    return {
        "few words": n_words(text) < 50,
        "repeated phrases": n_repeat_words(text) * 100 > n_words(text) * 50,
        "repeated lines": n_dup_lines(text) * 100 > n_lines(text) * 30,
        "symbols": n_symbols(text) * 10 > n_words(text),
        "word length": ~(word_chars(text) * 2).between(n_words(text) * 5, n_words(text) * 24),
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) * 2 > F.regexp_count(text, F.lit(r"\p{L}")),
    }


def cheapest_order(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of the rules by rejections per second of work on ``sample``, each among the rows that the rules before it leave."""
    def seconds(rule: Column) -> float:
        taken = []
        for _ in range(2):
            start = time.perf_counter()
            sample.agg(F.count_if(rule)).collect()
            taken.append(time.perf_counter() - start)
        return min(taken)

    idle = seconds(F.lit(False))
    cost = {name: max(seconds(rule) - idle, 1e-3) for name, rule in rules.items()}
    names = list(rules)
    flags = [F.coalesce(rules[name], F.lit(False)).alias(f"r{i}") for i, name in enumerate(names)]
    patterns = sample.select(*flags).groupBy(*[f"r{i}" for i in range(len(names))]).count().collect()
    order: list[str] = []
    while len(order) < len(names):
        left = [p for p in patterns if not any(p[names.index(done)] for done in order)]
        gain = {name: sum(p["count"] for p in left if p[i]) / cost[name] for i, name in enumerate(names) if name not in order}
        order.append(max(gain, key=lambda name: (gain[name], -cost[name])))
    return order


def judge_texts(documents: DataFrame, rules: dict[str, Column] | None = None, text: str = "text", sample_rows: int = SAMPLE_ROWS,
                name: str = "rejected_by") -> DataFrame:
    """Add the rule that rejects each document, null for those to keep. A document that several rules reject
    names the first in the cascade's order, which may differ between runs; whether it is kept never does.

    ``rules`` maps names to conditions over the columns of ``documents`` (default: :func:`text_rules`); one that
    is null rejects nothing. A null text counts as empty. About ``sample_rows`` rows are used to order the rules."""
    rules = rules or text_rules(F.coalesce(F.col(f"`{text}`"), F.lit("")))
    total = documents.count()
    sample = stored(documents.sample(min(1.0, sample_rows / max(total, 1)), seed=7)) if total else documents
    order = cheapest_order(sample, rules) if total else list(rules)
    verdict = reduce(lambda chain, rule: chain.when(rules[rule], F.lit(rule)), order[1:], F.when(rules[order[0]], F.lit(order[0])))
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() != name.lower()]
    return documents.select(*kept, verdict.alias(name))
