"""Quality rules that take a document's host into account.

Each text is measured in one pass over its row. Documents that miss a usual
limit count as failures of their host; a host's failure rate is shrunk
towards that of all hosts with a beta prior fitted to the hosts themselves, so
a host with few documents is not condemned by one of them. The verdict on a
host widens or narrows the limits of its documents: the further its rate lies
above that of other hosts, the less they may have of anything bad.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.texts import written

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
#: Highest values that a document of an average host may have.
LIMITS = {
    "symbols_per_word": 0.3,
    "capitals_share": 0.5,
    "separators_per_word": 0.3,
    "duplicate_line_share": 0.6,
    "characters_per_word": 15.0,
}
#: Limits change by this much for each unit between a host's failure rate and the
#: hosts' mean, and stay within these shares. Ordinary prose has less than the least.
HOST_WEIGHT, LEAST_SHARE, GREATEST_SHARE = 2.0, 0.65, 1.25
#: Verdicts of at most this many hosts are sent to every executor.
BROADCAST_HOSTS = 100_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that the text holds more than once."""
    last = F.size(words) - 3
    windows = F.when(
        last >= 0,
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(found: Column) -> Column:
        pairs = F.array_sort(F.transform(found, lambda window, i: F.struct(window.alias("window"), i.alias("start"))))
        return let(pairs, lambda rows: let(F.array_sort(repeats(rows)), width))

    def repeats(rows: Column) -> Column:
        same = lambda row, i: F.coalesce(F.get(rows, i)["window"] == row["window"], F.lit(False))
        return F.transform(F.filter(rows, lambda row, i: same(row, i + 1) | same(row, i - 1)), lambda row: row["start"])

    def width(starts: Column) -> Column:
        each = F.transform(starts, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - start, F.lit(3))))
        return F.aggregate(each, F.lit(0), lambda total, x: total + x)

    return let(windows, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)))


def measures(text: Column) -> Column:
    """A struct of counts over a whole text."""
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_separators": F.regexp_count(text, F.lit(r"[|!]")),
        "n_capitals": F.char_length(F.regexp_replace(text, r"\P{Lu}+", "")),
    }
    by_word = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    )
    by_line = lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    return F.struct(
        let(words, by_word).alias("words"),
        let(lines, by_line).alias("lines"),
        *(value.cast("long").alias(name) for name, value in counts.items()),
    )


def limit_share() -> Column:
    """How far a measured document goes towards its nearest limit; 1 is at the limit."""
    words = F.greatest("n_words", F.lit(1))
    values = {
        "symbols_per_word": F.col("n_symbols") / words,
        "capitals_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "separators_per_word": F.col("n_separators") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "characters_per_word": F.col("word_chars") / words,
    }
    return F.greatest(*(values[name] / limit for name, limit in LIMITS.items()))


def host_verdicts(measured: DataFrame, host: str) -> DataFrame:
    """Failure rate of each host, shrunk by a beta prior, and the share of every limit it may use.

    The prior's mean and strength are those of the hosts' own rates (method of
    moments). With a single host, or equal rates, the prior weighs as much as
    1,000 documents.
    """
    failed = F.avg((F.col("base_failed") | (F.col("limit_share") > 1)).cast("int"))
    hosts = measured.groupBy(host).agg(F.count(F.lit(1)).alias("n_docs"), failed.alias("rate"))
    spread = F.greatest(F.coalesce(F.var_samp("rate"), F.lit(0.0)), F.lit(0.0))
    prior = hosts.agg(F.avg("rate").alias("mean"), spread.alias("spread"))
    strength = F.when(
        F.col("spread") > 0, F.least(F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("spread") - 1, F.lit(1.0)), F.lit(1000.0))
    ).otherwise(1000.0)
    # The prior is a single row.
    shrunk = (F.col("rate") * F.col("n_docs") + F.col("mean") * strength) / (F.col("n_docs") + strength)
    allowed = F.least(F.greatest(1 + HOST_WEIGHT * (F.col("mean") - shrunk), F.lit(LEAST_SHARE)), F.lit(GREATEST_SHARE))
    return hosts.crossJoin(F.broadcast(prior)).select(F.col(host).alias("verdict_host"), shrunk.alias("host_rate"), allowed.alias("allowed"))


def judge_documents(docs: DataFrame, keep: list[str], host: str = "source") -> DataFrame:
    """Measures and verdict of every document.

    A document is kept if it passes the base rules and stays within its host's
    share of every limit. Returns ``row`` (a struct of the columns in ``keep``, whatever their
    names), the measures, base_failed, host_rate and kept. A null text is
    empty and fails; documents without a host form a host of their own;
    repeated rows are judged alike, and very long texts are read whole.
    """
    text = F.coalesce("text", F.lit(""))
    seen = docs.select(F.struct(*keep).alias("row"), F.col(host).alias("host"), measures(text).alias("m"))
    flat = seen.select("row", "host", "m.words.*", "m.lines.*", "m.n_symbols", "m.n_separators", "m.n_capitals")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = flat.withColumns({"base_failed": base, "limit_share": limit_share()})
    measured = written(judged, "quality-rules")
    verdicts = written(host_verdicts(measured, "host"), "host-verdicts")
    if verdicts.count() <= BROADCAST_HOSTS:  # else the documents are shuffled by host
        verdicts = F.broadcast(verdicts)
    joined = measured.join(verdicts, F.col("host").eqNullSafe(F.col("verdict_host")), "left")
    kept = ~F.col("base_failed") & (F.col("limit_share") <= F.col("allowed"))
    return joined.withColumn("kept", kept).drop("host", "verdict_host", "limit_share", "allowed")
