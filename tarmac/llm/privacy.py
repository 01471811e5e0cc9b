"""Personal data in texts, and words that give it away.

Addresses, card and phone numbers are found by pattern and checked. Removing
them may not be enough: a rare name next to the same address, time and again,
still tells whose it is. So the corpus is asked how strongly each word reveals a
protected value. Of the distinct lines that hold a word, the share in which it
stands near the value estimates the chance to guess the value from the word; the
logarithm of that chance over the value's own frequency is the information it
discloses, in bits. Words over both thresholds are marked wherever they stand:
those that nearly settle the value are to be removed, the others generalised.

Lines that are copied to many documents count once, so near copies of a document
do not make all its words look revealing. Everything is built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import bound, whole
from tarmac.session import written_stage

# A match starts where the last one ended or where no earlier start could match as well, and
# never gives back what it has read, so that long runs of letters or digits take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters on either side of a value in which words count as near.
NEAR = 80
_IN_WORD = r"[\p{L}\p{M}\p{N}]"
_WORD = f"{_IN_WORD}+"


@dataclass(frozen=True)
class Disclosure:
    """A word is marked from this chance and information on, if enough distinct lines support it."""

    chance: float = 0.5
    settled: float = 0.9
    bits: float = 8.0
    lines: int = 5


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """The valid matches of a kind as an array of (kind, start, end, value), in code points."""
    pattern = PATTERNS[kind]
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)")

    def placed(matches: Column) -> Column:
        # The pieces between matches, and the matches' own lengths, give each match's place.
        gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), F.lit(1), F.size(matches))
        pairs = F.zip_with(matches, gaps, lambda m, gap: F.struct(m.alias("value"), gap.alias("gap")))
        def step(acc: Column, p: Column) -> Column:
            start = acc["at"] + p["gap"]
            end = start + F.length(p["value"])
            one = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), p["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(acc["found"], F.array(one)).alias("found"))
        found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda acc: acc["found"])
        return F.filter(found, lambda x: _valid(kind, x["value"]))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return bound(matches, lambda m: F.when(F.size(m) == 0, none).otherwise(placed(m)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def patterned(text: Column) -> Column:
    """All values found by pattern, by kind and then by start."""
    return F.concat(*[_spans(text, kind) for kind in PATTERNS])


def revealing_words(docs: DataFrame, limits: Disclosure = Disclosure()) -> tuple[DataFrame, DataFrame]:
    """(word, action) of revealing words, and (text_hash, word) for the texts they stand in.

    ``docs`` has text and text_hash.
    """
    texts = docs.select("text_hash", F.explode(F.split(whole(F.col("text")), "\n")).alias("line"))
    # No value spans lines, and none is without a digit or an @.
    held = (texts.filter(F.col("line").rlike("[0-9@]")).withColumn("found", patterned(F.col("line")))
            .select(F.xxhash64("line").alias("line_hash"), "line", F.explode("found").alias("v")))
    # One character more on either side shows which words are cut; those, and letters joined to the value, are no words.
    padded = F.concat(F.lit(" "), "line", F.lit(" "))
    sides = (padded.substr(F.greatest(F.col("v.start") - NEAR, F.lit(0)) + 1, F.least(F.col("v.start"), F.lit(NEAR)) + 1),
             padded.substr(F.col("v.end") + 2, F.lit(NEAR + 1)))
    around = F.concat_ws(" ", *[F.regexp_replace(side, f"^{_WORD}|{_WORD}$", "") for side in sides])
    near = written_stage(held.select("line_hash", F.xxhash64("v.value").alias("value"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower(around), F.lit(_WORD), F.lit(0)))).alias("word")).distinct(), "near-values")
    values = near.select("line_hash", "value").distinct().groupBy("value").agg(F.count("*").alias("n_value"))
    in_held = near.select("line_hash", "word").distinct().groupBy("word").agg(F.count("*").alias("n_held"))
    both = near.groupBy("word", "value").agg(F.count("*").alias("n_both")).filter(F.col("n_both") >= limits.lines)
    # A word's lines are at least those near values, which rules out common words before they are counted.
    able = written_stage(both.join(in_held, "word").filter(F.col("n_both") >= limits.chance * F.col("n_held")), "candidates")
    words = texts.select("text_hash", F.xxhash64("line").alias("line_hash"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("line"), F.lit(_WORD), F.lit(0)))).alias("word"))
    placed = written_stage(words.join(able.select("word").distinct(), "word"), "candidate-places")
    lines = placed.select("word", "line_hash").distinct().groupBy("word").agg(F.count("*").alias("n_word"))
    total = near.select("line_hash").distinct().count()
    chance = F.col("n_both") / F.col("n_word")
    judged = able.join(lines, "word").join(values, "value").filter(
        (chance >= limits.chance) & (F.log2(chance * max(total, 1) / F.col("n_value")) >= limits.bits))
    action = F.when(F.max(chance) >= limits.settled, "remove").otherwise("generalise")
    revealing = written_stage(judged.groupBy("word").agg(action.alias("action")), "revealing")
    return revealing, placed.join(revealing, "word").select("text_hash", "word", "action").distinct()


def personal_data(docs: DataFrame, limits: Disclosure = Disclosure()) -> DataFrame:
    """doc_id, found and revealing for every row of ``docs``: arrays of (kind, start, end, value).

    Null text counts as empty. Repeated rows are all returned, and a value or word
    is marked in each of them. Revealing words inside a value found by pattern are
    not marked again.
    """
    keyed = docs.select("doc_id", whole(F.col("text")).alias("text"), F.xxhash64("text").alias("text_hash"))
    base = written_stage(keyed.select("doc_id", "text_hash", patterned(F.col("text")).alias("found")), "found")
    _, in_text = revealing_words(keyed, limits)
    marked = in_text.groupBy("text_hash").agg(F.array_join(F.sort_array(F.collect_set("word")), "|").alias("words"))
    pattern = F.concat(F.lit(f"(?iu)(?<!{_IN_WORD})(?:"), "words", F.lit(f")(?!{_IN_WORD})"))
    # Each text has a pattern of its own words.
    texts = keyed.join(marked, "text_hash").dropDuplicates(["text_hash"]).withColumn("found", patterned(F.col("text")))
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)")
    hits = F.regexp_extract_all("text", pattern, F.lit(0))
    gaps = F.transform(F.split("text", pattern, -1), F.length)
    pairs = F.zip_with(hits, F.slice(gaps, F.lit(1), F.size(hits)), lambda m, gap: F.struct(m.alias("value"), gap.alias("gap")))

    def step(acc: Column, p: Column) -> Column:
        start = acc["at"] + p["gap"]
        end = start + F.length(p["value"])
        one = F.struct(F.lit("term").alias("kind"), start.alias("start"), end.alias("end"), p["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["found"], F.array(one)).alias("found"))

    placed = texts.select("text_hash", F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), step,
                                                   lambda acc: acc["found"]).alias("terms"))
    outside = F.filter("terms", lambda t: ~F.exists("found", lambda x: (x["start"] < t["end"]) & (t["start"] < x["end"])))
    return base.join(placed, "text_hash", "left").select(
        "doc_id", "found", F.when(F.col("terms").isNull(), none).otherwise(outside).alias("revealing"))


def summary(found: DataFrame) -> DataFrame:
    """Counts by kind, the digest of the values found by pattern, and all spans."""
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in PATTERNS], F.sha2(_listed(F.col("found")), 256).alias("base_sha256"),
                        _listed(F.concat("found", "revealing")).alias("spans"))
