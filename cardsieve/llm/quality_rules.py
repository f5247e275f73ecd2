"""Quality rules on documents, and verdicts on the hosts they come from.

Every rule is counted per document with built-in functions. A host's share of failing
documents is then shrunk towards the corpus: hosts are taken as draws from a beta
distribution whose two parameters are fitted to the hosts at hand, so that a host with
three documents isn't judged by three documents alone. Documents of a host whose
shrunken failure rate is too high are rejected with it, as is each document that breaks
a rule itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.text import WHITE_SPACE
from cardsieve.session import materialize, small_side

WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A document fails on its symbols when they outnumber this percentage of its words.
MAX_SYMBOL_PERCENT = 100
#: A document fails on its lines when more of them are repeats than this percentage of its words.
MAX_DUP_LINE_PERCENT = 10
MAX_HOST_FAILURE_RATE = 0.5
SYMBOLS = "#*$%&|<>"

_SPACE_RUN = "[ \\t-\\r]+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _from(array: str, position: int) -> Column:
    """The elements of an array from a position (counted from 1) on."""
    return F.slice(array, position, F.greatest(F.size(array), F.lit(1)))


def _beside(*arrays: str) -> Column:
    """Structs of the elements that stand at the same place, null where an array has ended."""
    return F.arrays_zip(*arrays)


def count_rules(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules look at, and ``base_failed``.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``,
    words inside a window of three words that occurs at least twice in the text. A null
    or blank text has zero of each and fails.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    step = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE_RUN, -1)),
        "_lines": lines,
        "word_chars": F.char_length(_without(text, WHITE_SPACE)).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(_without(text, SYMBOLS))).cast("long"),
    })
    # Windows as (hash, position), sorted so that equal windows are neighbours.
    windows = F.transform(_beside("_words", "_second", "_third"), lambda w, i: F.when(
        w["_third"].isNotNull(), F.struct(F.xxhash64(w["_words"], w["_second"], w["_third"]).alias("h"), i.alias("i"))))
    step = step.withColumns({"_second": _from("_words", 2), "_third": _from("_words", 3)})
    step = step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.sort_array(F.filter(windows, lambda w: w.isNotNull())),
    }).drop("_lines", "_words", "_second", "_third")
    nothing = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    step = step.withColumns({"_before": F.concat(nothing, "_windows"), "_after": _from("_windows", 2)})
    repeated = F.filter(_beside("_windows", "_before", "_after"), lambda w: w["_windows"].isNotNull() & (
        F.coalesce(w["_before"]["h"] == w["_windows"]["h"], F.lit(False))
        | F.coalesce(w["_after"]["h"] == w["_windows"]["h"], F.lit(False))))
    step = step.withColumn("_starts", F.sort_array(F.transform(repeated, lambda w: w["_windows"]["i"]))).drop(
        "_windows", "_before", "_after")
    # Each repeated window adds the words up to the next one's start, three at most.
    gaps = F.zip_with("_starts", _from("_starts", 2),
                      lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    step = step.withColumn("n_repeat_words", F.aggregate(gaps, F.lit(0), lambda s, x: s + x).cast("long")).drop("_starts")
    return step.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _failed() -> Column:
    """Whether a document breaks any rule, from the output of :func:`count_rules`."""
    return (F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("n_words"))
            | (100 * F.col("n_dup_lines") > MAX_DUP_LINE_PERCENT * F.col("n_words")))


def host_verdicts(counted: DataFrame, host: str = "source",
                  max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """(host, n_docs, n_failed, failure_rate, host_rejected) from the output of :func:`count_rules`.

    The prior's mean and weight come from the hosts' own rates by the method of
    moments. Where the hosts don't differ by more than chance, or only one exists, the
    prior gets the weight of an average host. Documents without a host are in none.
    """
    hosts = counted.filter(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"), F.sum(_failed().cast("long")).alias("n_failed"))
    hosts = hosts.withColumn("rate", F.col("n_failed") / F.col("n_docs"))
    prior = hosts.agg(
        F.avg("rate").alias("mean"), F.var_pop("rate").alias("spread"),
        F.avg(1 / F.col("n_docs")).alias("one_by_n"), F.avg("n_docs").alias("usual_n"))
    # Var(rate) = m(1-m) * (1/n + (1 - 1/n) / (weight + 1)), solved for the weight.
    chance = F.col("mean") * (1 - F.col("mean"))
    beyond = F.col("spread") - chance * F.col("one_by_n")
    weight = F.when(beyond > 0, F.greatest(chance * (1 - F.col("one_by_n")) / beyond - 1, F.lit(0.0)))
    prior = prior.select("mean", F.coalesce(weight, F.col("usual_n")).alias("weight"))
    rate = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    return hosts.crossJoin(F.broadcast(prior)).select(  # the prior is a single row
        "host", "n_docs", "n_failed", rate.alias("failure_rate"), (rate > max_failure_rate).alias("host_rejected"))


def judge(counted: DataFrame, host: str = "source", max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """The output of :func:`count_rules` with ``kept``: neither the document nor its host fails.

    A null host is never rejected. The counted rows are written once to the shared
    checkpoint folder, so drop what isn't needed first.
    """
    counted = materialize(counted, "quality-rules")
    rejected = host_verdicts(counted, host, max_failure_rate).filter("host_rejected").select(
        F.col("host").alias("_host"), F.lit(True).alias("_rejected"))
    judged = counted.join(small_side(rejected), counted[host] == rejected["_host"], "left")
    return judged.withColumn("kept", ~_failed() & F.col("_rejected").isNull()).drop("_host", "_rejected")


def judge_documents(docs: DataFrame, host: str = "source",
                    max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """``docs`` with the rule counts, ``base_failed`` and ``kept``.

    The given columns come back unchanged; one that is named like an added column is
    replaced by it.
    """
    return judge(count_rules(docs), host, max_failure_rate)
