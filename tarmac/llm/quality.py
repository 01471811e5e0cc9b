"""Quality rules whose cutoffs carry a guarantee on wrongly rejected documents.

A rule rejects a document when one of its signals (symbols per word, share of
capitals, ...) reaches a cutoff. The rules tighten together, step by step, and
labelled documents decide separately per language how far. Steps are tested
from lenient to strict: a step is certified when the number of good documents
it rejects is so low that, were its true rate of false rejection at or over the
limit, that number or fewer would occur with a probability of at most the
allowed error (the exact binomial tail). Testing stops at the first step that
fails, so the steps need no correction among themselves; the allowed error is
divided by the number of languages. With the stated confidence, then, no
language loses more than ``max_false_rejection`` of its good documents.

Where labels are too few to certify anything (about 220 good documents with
five languages), the rules are off for that language.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.text import SPACE, bound, whole, without, words
from tarmac.session import written_stage

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")

#: Cutoffs of each rule, one a step, from lenient to strict; a signal at or over the cutoff rejects.
CUTOFFS = {
    "symbols_per_word": (4.0, 2.0, 1.0, 0.75, 0.5, 0.35, 0.2, 0.1),
    "capitals_per_char": (0.95, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2),
    "dup_line_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2),
    "repeat_word_share": (0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15),
}
STEPS = 8


@dataclass(frozen=True)
class Limits:
    """The guarantee: at most ``max_false_rejection`` of good documents, with probability 1 - ``error``."""

    max_false_rejection: float = 0.02
    error: float = 0.05


def _repeated_words(w: Column) -> Column:
    """Words inside a three-word window that occurs at least twice in the text."""
    n = F.size(w)
    windows = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twin = lambda x, j: (F.get(s, j - 1)["h"].eqNullSafe(x["h"])) | (F.get(s, j + 1)["h"].eqNullSafe(x["h"]))
            return F.sort_array(F.transform(F.filter(s, twin), lambda x: x["i"]))

        step = lambda acc, p: F.struct((acc["n"] + p + 3 - F.greatest(p, acc["end"])).alias("n"), (p + 3).alias("end"))
        first = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(bound(ordered, starts), first, step, lambda acc: acc["n"])

    repeated = bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(n < 4, F.lit(0)).otherwise(repeated)


def _repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with one ``measures`` struct of counts over the whole text (null text: all zero)."""
    text = whole(F.col("text"))
    length = F.length(text)
    from_words = bound(words(F.col("text")), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("r")))
    counts = {
        "n_words": F.col("_w")["n"], "word_chars": F.length(without(text, SPACE)),
        "n_symbols": length - F.length(without(text, SYMBOLS)), "n_dup_lines": _repeated_lines(text),
        "n_repeat_words": F.col("_w")["r"], "n_capitals": length - F.length(without(text, CAPITALS)),
        "n_lines": F.size(F.split(text, "\n")),
    }
    kept = [F.col(f"`{c}`") for c in docs.columns]
    return docs.withColumn("_w", from_words).select(
        *kept, F.struct(*[v.cast("long").alias(k) for k, v in counts.items()]).alias("measures"))


def base_failed(m: Column) -> Column:
    """Too short, or more than half of the words repeated."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _signals(m: Column) -> dict[str, Column]:
    share = lambda a, b: F.coalesce(F.try_divide(m[a].cast("double"), m[b]), F.lit(0.0))
    return {"symbols_per_word": share("n_symbols", "n_words"), "capitals_per_char": share("n_capitals", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"), "repeat_word_share": share("n_repeat_words", "n_words")}


def _tail(n: Column, k: Column, rate: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` draws that each hit with ``rate``, summed in logarithms."""
    import math

    odds = math.log(rate) - math.log1p(-rate)
    first = n * math.log1p(-rate)

    def step(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + odds
        top = F.greatest(acc["sum"], term)
        return F.struct((top + F.log(F.exp(acc["sum"] - top) + F.exp(term - top))).alias("sum"), term.alias("term"))

    # Beyond the mean the tail is over a half, far above any allowed error.
    hits = F.when(k < 1, F.array().cast("array<bigint>")).otherwise(F.sequence(F.lit(1).cast("long"), k))
    summed = F.aggregate(hits, F.struct(first.alias("sum"), first.alias("term")), step, lambda acc: F.exp(acc["sum"]))
    return F.when(k >= n * rate, F.lit(1.0)).otherwise(summed)


def first_step(measures: Column) -> Column:
    """The most lenient step at which a rule rejects, from 0 on; ``STEPS`` if none does."""
    def below(value: Column, cutoffs: tuple[float, ...]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cutoffs)), lambda cutoff: value < cutoff))

    return F.least(*(below(value, CUTOFFS[rule]) for rule, value in _signals(measures).items()))


def certified_steps(labelled: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """(stratum, step) for each language whose rules are on, from rows with ``measures``, ``lang`` and ``quality``.

    Among the certified steps the one that best separates bad from good
    documents is taken, the most lenient one of equals.
    """
    judged = labelled.filter(F.col("quality").isNotNull() & ~base_failed(F.col("measures")))
    good, bad = F.col("quality") == 1, F.col("quality") != 1
    counted = judged.groupBy(F.col("lang").alias("stratum"), first_step(F.col("measures")).alias("from")).agg(
        F.count_if(good).alias("good"), F.count_if(bad).alias("bad"))
    # A step rejects the documents that an earlier step rejects, too.
    steps = counted.select("*", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1))).alias("step"))
    hit = F.col("from") <= F.col("step")
    steps = steps.groupBy("stratum", "step").agg(
        F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad"), F.sum(F.when(hit, F.col("good")).otherwise(0)).alias("good_lost"),
        F.sum(F.when(hit, F.col("bad")).otherwise(0)).alias("bad_caught"))
    tests = F.count("*").over(Window.partitionBy("step"))
    p_value = _tail(F.col("n_good"), F.col("good_lost"), limits.max_false_rejection)
    in_order = Window.partitionBy("stratum").orderBy("step")
    passed = steps.withColumn("failed", (p_value > limits.error / tests).cast("int")).withColumn(
        "certified", F.max("failed").over(in_order) == 0)
    gain = F.coalesce(F.try_divide("bad_caught", "n_bad"), F.lit(0.0)) - F.try_divide("good_lost", "n_good")
    return passed.filter("certified and bad_caught > 0").groupBy("stratum").agg(
        F.max_by("step", F.struct(gain, -F.col("step"))).alias("step"))


def rejected(measures: Column, lang: Column, steps: DataFrame) -> Column:
    """Whether a rule rejects; the step of each language becomes a literal of the expression."""
    allowed = F.lit(-1)
    for row in steps.collect():
        allowed = F.when(lang.eqNullSafe(F.lit(row["stratum"])), row["step"]).otherwise(allowed)
    return first_step(measures) <= allowed


def _labelled(measured_docs: DataFrame, labels: DataFrame) -> DataFrame:
    quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return measured_docs.select("doc_id", "lang", "measures").join(quality, "doc_id")


def judge(docs: DataFrame, labels: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """doc_id, the measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    Null text counts as empty and fails the length rule; a null language is a
    stratum of its own; repeated rows are judged alike and all returned.
    """
    found = written_stage(measured(docs.select("doc_id", "text", "lang")).drop("text"), "measures")
    steps = certified_steps(_labelled(found, labels), limits)
    m = F.col("measures")
    return found.select("doc_id", *[m[c].alias(c) for c in MEASURES], base_failed(m).alias("base_failed"),
                        (~base_failed(m) & ~rejected(m, F.col("lang"), steps)).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    Null texts and those under fifty words go; a null language is one of its
    own; repeated rows all stay or all go. Rows are written with their measures
    first, so that every text is measured once, for the labels and the verdict.
    """
    # The row is packed, so that its columns may have any names.
    packed = docs.select(F.struct(F.col("*")).alias("doc"), "text")
    found = written_stage(measured(packed).drop("text"), "measured-documents")
    steps = certified_steps(_labelled(found.select("doc.doc_id", "doc.lang", "measures"), labels), limits)
    m = F.col("measures")
    return found.filter(~base_failed(m) & ~rejected(m, F.col("doc.lang"), steps)).select("doc.*")
