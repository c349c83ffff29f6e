"""Quality rules whose limits depend on how often a document's host breaks them.

Every document is measured (words, symbols, repeated lines and passages) and
held to ordinary limits.  The failures are summed by host, and each host's
failure rate is shrunk towards the rate of all hosts with a beta prior fitted to
them, so a host with few documents is not judged by chance.  Documents of hosts
that fail too often are then held to strict limits.  A document without faults
stays wherever it comes from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import BLANKS, let, settled, small_side, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """What a document may have: symbols per word, and repeated lines per line with a word."""

    symbols_per_word: float
    repeated_lines: float


ORDINARY = Limits(symbols_per_word=0.1, repeated_lines=0.5)
STRICT = Limits(symbols_per_word=0.05, repeated_lines=0.3)


def _windows(w: Column) -> Column:
    """A hash for each run of ``WINDOW`` words."""
    return F.when(F.size(w) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])))


def _covered(starts: Column) -> Column:
    """How many words the windows at these ascending positions cover together."""
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end")),
        lambda acc, i: F.struct(
            (acc["covered"] + i + WINDOW - F.greatest(acc["end"], i)).alias("covered"), (i + WINDOW).alias("end")),
        lambda acc: acc["covered"])


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more; ``windows`` are in text order."""
    def starts(placed: Column) -> Column:
        same = lambda i, j: F.get(placed, i)["h"] == F.get(placed, j)["h"]
        kept = F.filter(placed, lambda x, k: F.coalesce(same(k, k - 1), F.lit(False)) | F.coalesce(same(k, k + 1), F.lit(False)))
        return F.array_sort(F.transform(kept, lambda x: x["i"]))

    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _covered(let(placed, starts))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words and base_failed.

    Words are runs of non-blank characters; ``word_chars`` are their code
    points.  ``n_lines`` counts lines with a word, ``n_dup_lines`` those equal
    to an earlier one, ``n_repeat_words`` words in five-word windows found
    twice or more.  ``base_failed`` is set below 10 words or above 20 % of
    repeated words.  A NULL text counts as empty: zeros, and failed.  Input
    columns of the same names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    repeats = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _repeated_words(h)).otherwise(0)
    of_words = let(words(body), lambda w: F.struct(
        F.size(w).alias("n"), F.char_length(F.array_join(w, "")).alias("chars"),
        F.coalesce(let(_windows(w), repeats), F.lit(0)).alias("repeated")))
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    counted = docs.withColumns({"__words": of_words, "__lines": of_lines})
    return (counted.withColumns({
        "n_words": F.col("__words")["n"].cast("long"),
        "word_chars": F.col("__words")["chars"].cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_lines": F.col("__lines")["n"].cast("long"),
        "n_dup_lines": F.col("__lines")["repeated"].cast("long"),
        "n_repeat_words": F.col("__words")["repeated"].cast("long"),
    }).withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .drop("__words", "__lines"))


def breaks(limits: Limits) -> Column:
    """Whether a measured document exceeds a limit."""
    return ((F.col("n_symbols") > limits.symbols_per_word * F.col("n_words"))
            | (F.col("n_dup_lines") > limits.repeated_lines * F.col("n_lines")))


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failures, and the failure rate shrunk by an empirical beta prior.

    The prior's mean and weight are fitted to the spread of the hosts' own
    rates (method of moments); hosts that all fail alike get a heavy prior, so
    their rates move to the common one.  Documents without a host form one group.
    """
    failed = F.col("base_failed") | breaks(ORDINARY)
    hosts = measured.groupBy(F.col(host).alias("__host")).agg(
        F.count(F.lit(1)).alias("docs"), F.sum(failed.cast("long")).alias("failures"))
    mean = F.col("failures_all") / F.col("docs_all")
    total = hosts.agg(F.sum("docs").alias("docs_all"), F.sum("failures").alias("failures_all"),
                      F.count(F.lit(1)).alias("n_hosts"),
                      F.sum(F.col("failures") * F.col("failures") / F.col("docs")).alias("squares"),
                      F.sum(F.col("docs") * F.col("docs")).alias("docs_squared"))
    # Variance between hosts beyond what chance gives, from the weighted sum of squares.
    within = mean * (1 - mean)
    between = ((F.col("squares") - F.col("docs_all") * mean * mean - (F.col("n_hosts") - 1) * within)
               / F.greatest(F.col("docs_all") - F.col("docs_squared") / F.col("docs_all"), F.lit(1.0)))
    weight = F.when(between > 1e-6, F.greatest(within / between - 1, F.lit(1.0))).otherwise(1e6)
    prior = total.select(F.coalesce(mean, F.lit(0.0)).alias("prior_rate"), F.coalesce(weight, F.lit(1e6)).alias("prior_docs"))
    return (hosts.crossJoin(F.broadcast(prior))  # one row: the prior
            .withColumn("rate", (F.col("failures") + F.col("prior_rate") * F.col("prior_docs"))
                        / (F.col("docs") + F.col("prior_docs"))))


def judge(measured: DataFrame, host: str = "source", strict_above: float = 0.3) -> DataFrame:
    """Measured documents with ``host_rate`` and ``kept``.

    A document is kept unless it failed the base rules or exceeds the limits
    of its host: strict ones where the host's shrunk failure rate is above
    ``strict_above``.  ``measured`` is read twice, for the hosts and for the
    verdicts.
    """
    hosts = settled(host_rates(measured, host).select("__host", F.col("rate").alias("__rate")))
    joined = measured.join(small_side(hosts, row_bytes=200), F.col(host).eqNullSafe(F.col("__host")), "left")
    over = F.when(F.col("__rate") > strict_above, breaks(STRICT)).otherwise(breaks(ORDINARY))
    return (joined.withColumn("host_rate", F.col("__rate"))
            .withColumn("kept", ~F.col("base_failed") & ~over).drop("__host", "__rate"))
