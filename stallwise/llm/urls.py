"""URL filters: rules by host and path, and boosted trees for what no rule decides.

The trees see how a URL is built, not what it names: lengths, depth, share of
digits, entropy, parameters, and how often its host and path endings were
blocked among the labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.llm.text import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["url_length", "host_length", "path_length", "depth", "host_parts", "digit_ratio", "entropy", "parameters", "hyphens",
            "host_ending_blocked", "path_ending_blocked"]


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path): empty for null and for texts without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, CAPITALS, SMALL), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` whose host is this one or above it and whose path begins this one."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _lexical(urls: DataFrame) -> DataFrame:
    """Numbers that describe ``url_text``, and the endings whose history counts."""
    url = F.col("url_text")
    length = F.greatest(F.length(url), F.lit(1))
    share = [(F.length(url) - F.length(F.replace(url, F.lit(c)))) / length for c in SMALL + "0123456789/.-_=&?%"]
    entropy = sum((F.when(s > 0, -s * F.log2(s)).otherwise(0.0) for s in share), F.lit(0.0))
    return urls.select(
        "*", F.length(url).alias("url_length"), F.length("url_host").alias("host_length"), F.length("url_path").alias("path_length"),
        F.size(F.split("url_path", "/")).alias("depth"), F.size(F.split("url_host", r"\.")).alias("host_parts"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / length).alias("digit_ratio"), entropy.alias("entropy"),
        F.length(F.regexp_replace(url, "[^=]", "")).alias("parameters"), F.length(F.regexp_replace("url_host", "[^-]", "")).alias("hyphens"),
        F.substring_index("url_host", ".", -1).alias("host_ending"),
        F.regexp_extract("url_path", r"(\.[A-Za-z0-9]{1,8}|/)$", 1).alias("path_ending"))


def judge_urls(urls: DataFrame, rules: dict[str, str], url: str = "url", sample_rows: int = 20_000, trees: int = 12) -> DataFrame:
    """Add host, path, rule (null if none fits) and verdict, ``allow`` or ``block``.

    ``rules`` maps ``host/path`` to a verdict. The trees learn from at most
    ``sample_rows`` URLs that rules decide and judge all others; while the rules
    have decided nothing, or always the same, the others get that verdict
    (``allow`` if nothing). Columns named like a new one are replaced."""
    made = {"host", "path", "rule", "verdict"}
    kept = [c for c in urls.columns if c.lower() not in made]
    host, path = split_url(F.col(f"`{url}`"))
    rows = urls.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.coalesce(F.col(f"`{url}`"), F.lit("")).alias("url_text"),
                       host.alias("url_host"), path.alias("url_path"))
    rows = rows.withColumn("url_rule", matching_rule(F.col("url_host"), F.col("url_path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("url_rule") == rule, F.lit(verdict)).otherwise(ruled)
    rows = rows.withColumn("ruled", ruled)
    labelled = stored(rows.filter("ruled is not null").select("url_text", "url_host", "url_path", (F.col("ruled") == "block").cast("double").alias("label"))
                .orderBy(F.xxhash64("url_text"), "url_text").limit(sample_rows))
    seen = [r.label for r in labelled.select("label").distinct().collect()]
    if len(seen) < 2:
        judged = rows.withColumn("guess", F.lit("block" if seen == [1.0] else "allow"))
    else:
        examples = _lexical(labelled)

        def described(table: DataFrame) -> DataFrame:
            for kind in ("host_ending", "path_ending"):
                # as many rows as the sample has endings, at most
                history = examples.groupBy(kind).agg(((F.sum("label") + 0.5) / (F.count("*") + 1)).alias(f"{kind}_blocked"))
                table = table.join(F.broadcast(history), kind, "left").fillna(0.5, [f"{kind}_blocked"])
            return VectorAssembler(inputCols=FEATURES, outputCol="url_features").transform(table)

        model = GBTClassifier(featuresCol="url_features", labelCol="label", maxIter=trees, maxDepth=4, seed=1,
                              predictionCol="blocked").fit(described(examples))
        judged = model.transform(described(_lexical(rows))).withColumn("guess", F.when(F.col("blocked") == 1.0, "block").otherwise("allow"))
    return judged.select(*[F.col("row")[c].alias(c) for c in kept], F.col("url_host").alias("host"), F.col("url_path").alias("path"),
                         F.col("url_rule").alias("rule"), F.coalesce("ruled", "guess").alias("verdict"))
