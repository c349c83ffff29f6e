"""Block or allow URLs by a list of rules, and by rules mined from the URLs that the list decides.

Listed rules name a host and a path; they hold for subdomains and longer paths,
and the longest fitting one wins.  Their verdicts label the URLs: FP-growth finds
combinations of URL tokens that are frequent and mostly belong to blocked URLs, where
URLs without a listed rule count as not blocked.  A shorter combination makes longer ones that contain it
redundant.  Mined rules then judge the other URLs by an inverted index, in which
each rule stands under one token only.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import lower_ascii, settled, small_side

BLOCK, ALLOW = "block", "allow"
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.6
_BLOCKED = "=blocked"


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z in lower case) and ``path``; both empty for NULL or without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.char_length(host) + 1, F.char_length(rest)), r"(?s)^[^?#]*", 0)
    return pages.withColumns({"host": lower_ascii(host), "path": path})


def listed_rule(rules: dict[str, str]) -> Column:
    """The longest of the ``rules`` (host/path) that fits a page's host and path, else NULL."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, _, path = rule.partition("/")
        of_host = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        fits = F.when(of_host & F.startswith("path", F.lit("/" + path)), rule).otherwise(fits)
    return fits


def tokens() -> Column:
    """What rules combine: the host's domain endings and the path's parts but for the last, each once."""
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(3))), lambda n: F.concat(
        F.lit("host:"), F.array_join(F.slice(labels, F.size(labels) - n + 1, n), ".")))
    folders = F.filter(F.split(F.regexp_extract("path", r"(?s)^(.*)/", 1), "/"), lambda p: p != "")
    return F.when(F.col("host") != "", F.array_distinct(F.concat(
        endings, F.transform(folders, lambda p: F.concat(F.lit("path:"), p))))).otherwise(F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(antecedent, confidence) of token combinations that tell a blocked URL; ``labelled`` has tokens and blocked."""
    baskets = labelled.select(F.when(F.col("blocked"), F.concat("tokens", F.array(F.lit(_BLOCKED)))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = settled(model.associationRules.where(F.element_at("consequent", 1) == _BLOCKED)
                    .select(F.array_sort("antecedent").alias("antecedent"), "confidence"))
    shorter = rules.select(F.col("antecedent").alias("part"), F.element_at("antecedent", 1).alias("first"))
    inside = (rules.select("antecedent", F.explode("antecedent").alias("first")).join(shorter, "first")
              .where((F.size("part") < F.size("antecedent")) & (F.size(F.array_except("part", "antecedent")) == 0)))
    return rules.join(inside.select("antecedent").distinct(), "antecedent", "left_anti")


def judge(pages: DataFrame, rules: dict[str, str], url: str = "url",
          min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``pages`` with host, path, rule (NULL where none is listed) and verdict (``block`` or ``allow``).

    ``rules`` maps ``host/path`` to a verdict.  Pages without a listed rule are
    blocked if a mined one fits, else allowed; so are those without a URL.
    Input columns of the result's names are replaced.
    """
    parted = with_parts(pages, url).withColumns({"rule": listed_rule(rules), "tokens": tokens()})
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    labelled = parted.select("tokens", F.coalesce(verdicts[F.col("rule")] == BLOCK, F.lit(False)).alias("blocked"))
    mined = settled(mine_rules(labelled, min_support, min_confidence))
    # Under each rule's first token: the rules to try on a URL that has the token.
    index = settled(mined.groupBy(F.element_at("antecedent", 1).alias("token")).agg(F.collect_list("antecedent").alias("rules")))
    # Distinct token sets are far fewer than URLs, since numbered pages of a folder share theirs.
    sets = parted.where(F.col("rule").isNull()).select("tokens").distinct()
    hit = (sets.select("tokens", F.explode("tokens").alias("token")).join(small_side(index, row_bytes=2000), "token")
           .where(F.exists("rules", lambda r: F.size(F.array_except(r, F.col("tokens"))) == 0))
           .select(F.col("tokens").alias("__tokens")).distinct())
    hit = settled(hit.withColumn("__hit", F.lit(True)))
    judged = parted.join(small_side(hit, row_bytes=500), F.col("tokens") == F.col("__tokens"), "left")
    mined_verdict = F.when(F.col("__hit"), BLOCK).otherwise(ALLOW)
    return judged.withColumn("verdict", F.coalesce(verdicts[F.col("rule")], mined_verdict)).drop("tokens", "__tokens", "__hit")
