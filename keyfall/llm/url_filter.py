"""URL filters: explicit rules first, then character models of accepted and rejected URLs.

URLs that a rule decides teach two smoothed Markov models, one for accepted
and one for rejected URLs.  The other URLs are judged by the difference of
their log-likelihoods per character, against a threshold calibrated on
rule-decided URLs that the models have not seen.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfall.llm.storage import staged

ALLOW, BLOCK = "allow", "block"
RULES = ((BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/"))
# Characters before a character that its chance depends on, at most.
ORDER = 3
# Weight of the shorter context's estimate, in observations.
SMOOTHING = 2.0
# One in so many rule-decided URLs calibrates the threshold and is not learned from.
CALIBRATION = 5


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both are empty for null and for text without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule that fits, or null.

    A rule is a host and the beginning of a path; it also fits all subdomains.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def _grams(text: Column, shortest: int) -> Column:
    """Each character of the text together with the ``shortest`` - 1 to ORDER characters before it."""
    padded = F.concat(F.lit("^" * ORDER), text)
    return F.flatten(F.transform(F.sequence(F.lit(1), F.length(text)), lambda at: F.array(
        *[F.substring(padded, at + ORDER + 1 - size, F.lit(size)) for size in range(shortest, ORDER + 2)])))


def log_ratios(urls: DataFrame) -> DataFrame:
    """``gram`` and ``log_ratio`` for every character in its longest context.

    ``urls`` has a ``text``, its number of rows ``n`` and the ``lesson``
    (allow, block or null) that it teaches.  A character's chance after a
    context mixes its count there with its chance after the shorter context.
    """
    counts = staged(urls.select("n", "lesson", F.explode(_grams(F.col("text"), 1)).alias("gram")).groupBy("gram").agg(
        *[F.sum(F.when(F.col("lesson") == v, F.col("n")).otherwise(0)).cast("double").alias(v)
          for v in (ALLOW, BLOCK)]), "url_grams")
    chances = None
    for size in range(1, ORDER + 2):
        level = counts.where(F.length("gram") == size).withColumn("context", F.substring("gram", 1, size - 1))
        totals = level.groupBy("context").agg(*[F.sum(v).alias(f"{v}_all") for v in (ALLOW, BLOCK)],
                                              F.count("*").alias("letters"))
        level = level.join(totals, "context")
        if chances is None:
            shorter = [(1 / F.col("letters")).alias(f"{v}_p") for v in (ALLOW, BLOCK)]
            level = level.select("*", *shorter)
        else:
            level = level.withColumn("suffix", F.substring("gram", 2, size - 1)).join(
                chances.withColumnRenamed("gram", "suffix"), "suffix")
        chances = level.select("gram", *[
            ((F.col(v) + SMOOTHING * F.col(f"{v}_p")) / (F.col(f"{v}_all") + SMOOTHING)).alias(f"{v}_p")
            for v in (ALLOW, BLOCK)])
    return chances.select("gram", (F.log(f"{ALLOW}_p") - F.log(f"{BLOCK}_p")).alias("log_ratio"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES) -> DataFrame:
    """The id column, ``host``, ``path``, ``rule``, ``log_ratio`` (per character) and ``verdict`` of every row.

    ``rule`` is null where the models decide.  URLs without a character, and
    all of them if the rules leave one model without URLs, are allowed.
    """
    host, path = url_parts(F.col(url_col))
    parted = pages.select(id_col, host.alias("host"), path.alias("path"))
    parted = parted.withColumn("_match", matching_rule(F.col("host"), F.col("path"), rules))
    # Digits are alike, and the host's end is marked by the path's slash.
    parted = parted.withColumn("text", F.regexp_replace(F.concat("host", "path"), "[0-9]", "0"))
    urls = staged(parted.groupBy("text", F.col("_match.verdict").alias("label")).agg(F.count("*").alias("n")), "urls")
    unseen = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION)) == 0
    ratios = log_ratios(urls.select("text", "n", F.when(~unseen, F.col("label")).alias("lesson")))
    scores = staged(urls.select("text", "label", "n", F.explode(_grams(F.col("text"), ORDER + 1)).alias("gram"))
                    .join(staged(ratios, "url_model"), "gram").groupBy("text", "label", "n")
                    .agg(F.avg("log_ratio").alias("log_ratio")), "url_scores")
    threshold = _threshold(scores.where(unseen))
    judged = parted.join(scores.select("text", F.col("label").alias("_label"), "log_ratio"),
                         (F.col("_label").eqNullSafe(F.col("_match.verdict"))) & (parted.text == scores.text), "left")
    by_model = F.when(F.col("log_ratio") < threshold, BLOCK).otherwise(ALLOW)
    return judged.select(id_col, "host", "path", F.col("_match.rule").alias("rule"), "log_ratio",
                         F.coalesce("_match.verdict", by_model).alias("verdict"))


def _threshold(scores: DataFrame) -> float:
    """Where accepted and rejected URLs are misjudged equally often, if both spread normally around their means."""
    found = {r.label: r for r in scores.where("label is not null").groupBy("label").agg(
        F.avg("log_ratio").alias("mean"), F.coalesce(F.stddev_pop("log_ratio"), F.lit(0.0)).alias("spread")).collect()}
    if len(found) < 2:
        return float("-inf")
    accepted, rejected = found[ALLOW], found[BLOCK]
    spread = accepted.spread + rejected.spread or 1.0
    share = rejected.spread / spread if accepted.spread + rejected.spread else 0.5
    return rejected.mean + share * (accepted.mean - rejected.mean)
