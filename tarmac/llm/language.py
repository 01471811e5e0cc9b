"""Language identification from averaged subword embeddings.

Every word of a text is cut into pieces of three and four bytes, word ends
included. A piece is hashed to a row of an embedding table; the text is the
average of its pieces, and a linear softmax turns that into probabilities. Both
layers are trained together by stochastic gradient descent on a sample of
labelled documents of stated size. Part of the sample is set aside to scale the
scores so that they match how often a prediction is right, and to find the score
below which a prediction is marked as not reliable.

As both layers are linear, a trained model is one table of a number per piece
and language, which is all that prediction needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Rows of the embedding table.
BUCKETS = 2**15
#: Bytes of text that are hashed at once.
SLICE = 2**20
#: Letters in lower case; bytes that are not part of a letter count as a space.
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class Training:
    """How many labelled documents are used, and how they are fitted.

    About ``sample`` are drawn evenly, and more of rare languages, up to ``per_language`` of each.
    """

    sample: int = 4000
    per_language: int = 500
    dimensions: int = 16
    epochs: int = 6
    rate: float = 0.5
    set_aside: float = 0.2
    precision: float = 0.99
    seed: int = 7


@dataclass(frozen=True)
class Model:
    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float


def pieces(text: bytes) -> np.ndarray:
    """Table rows of all pieces: three or four bytes with no space but at the ends."""
    b = _LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)].astype(np.uint32)
    if len(b) < 4:
        return np.zeros(0, np.int64) if len(b) < 3 or b[1] == 32 else (b[:1] * 7919 + b[1:2] * 104729) % BUCKETS
    inner = b != 32
    three = inner[1:-1]
    four = inner[1:-2] & inner[2:-1]
    h3 = (b[:-2] * np.uint32(2654435761) ^ b[1:-1] * np.uint32(40503) ^ b[2:] * np.uint32(2246822519)) * np.uint32(3266489917)
    h4 = (h3[:-1] ^ b[3:] * np.uint32(668265263)) * np.uint32(374761393)
    return np.concatenate([h3[three], h4[four]]) >> np.uint32(17)


def trained(texts: list[str], langs: list[str], how: Training = Training()) -> Model:
    """Fit on the given texts; with no texts the model knows no language."""
    languages = sorted(set(langs))
    if not languages:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)
    random = np.random.default_rng(how.seed)
    counted = []
    for text in texts:
        at, n = np.unique(pieces(text.encode()), return_counts=True)
        counted.append((at, (n / max(n.sum(), 1)).astype(np.float32)))
    truth = np.array([languages.index(x) for x in langs])
    order = random.permutation(len(texts))
    aside = order[: int(len(texts) * how.set_aside)]
    # A language with all its texts set aside would not be learnt.
    aside = aside[np.isin(truth[aside], truth[order[len(aside):]])]
    fit = order[~np.isin(order, aside)]
    inner = random.normal(0, 0.1, (BUCKETS, how.dimensions)).astype(np.float32)
    outer, bias = random.normal(0, 0.1, (how.dimensions, len(languages))), np.zeros(len(languages))
    for epoch in range(how.epochs):
        rate = how.rate * (1 - epoch / how.epochs)
        for i in random.permutation(fit):
            at, share = counted[i]
            if len(at):
                mean = share @ inner[at]
                wrong = _softmax(mean @ outer + bias)
                wrong[truth[i]] -= 1
                back = outer @ wrong
                outer -= rate * np.outer(mean, wrong)
                bias -= 0.1 * rate * wrong
                # Scaled by the number of pieces, as each has a small share of a long text.
                inner[at] -= (rate * min(len(at), 200) * share[:, None] * back[None, :]).astype(np.float32)
    table = inner @ outer
    logits = np.array([counted[i][1] @ table[counted[i][0]] + bias for i in aside]).reshape(-1, len(languages))
    temperature, least = _calibrated(logits, truth[aside], how.precision)
    return Model(languages, table.astype(np.float32), bias, temperature, least)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _calibrated(logits: np.ndarray, truth: np.ndarray, precision: float) -> tuple[float, float]:
    """The temperature with the least log loss, and the lowest score from which predictions are as often right as asked."""
    if not len(truth):
        return 1.0, 0.0
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    p = _softmax(logits / temperature)
    order = np.argsort(-p.max(axis=1))
    right = np.cumsum(p.argmax(axis=1)[order] == truth[order]) / np.arange(1, len(truth) + 1)
    enough = np.flatnonzero(right >= precision)
    return float(temperature), float(p.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0


def predicted(text: str | None, model: Model) -> tuple[str, float]:
    """Language and score of a whole text; unknown with score 0 without a letter."""
    if not text or not model.languages or not any(c.isalpha() for c in text):
        return UNKNOWN, 0.0
    raw, total, n = text.encode(), np.zeros(len(model.languages)), 0
    for start in range(0, len(raw), SLICE):
        found = pieces(raw[start: start + SLICE])
        seen = np.bincount(found, minlength=BUCKETS) if len(found) > BUCKETS else None
        total += seen @ model.table if seen is not None else model.table[found].sum(axis=0)
        n += len(found)
    p = _softmax((total / max(n, 1) + model.bias) / model.temperature)
    return model.languages[int(p.argmax())], float(p.max())


def fitted(labelled: DataFrame, how: Training = Training()) -> Model:
    """A model from rows with ``doc_id``, ``text`` and ``lang``, of which a sample with every language is drawn by a hash."""
    known = labelled.filter("text is not null and lang is not null").select("text", "lang", F.xxhash64("doc_id", "text").alias("draw"))
    # Repeated rows have one hash, so they count once.
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n")).collect()}
    evenly = how.sample / max(1, sum(sizes.values()))
    # A share of the hash range for each language, so that each task sends its part of the sample and no more.
    shares = known.sparkSession.createDataFrame(
        [(lang, int(min(1.0, max(evenly, how.per_language / max(1, n))) * 2**40)) for lang, n in sizes.items()], "lang string, share long")
    drawn = (known.join(F.broadcast(shares), "lang").filter(F.pmod("draw", F.lit(2**40)) <= F.col("share"))
             .dropDuplicates(["lang", "draw"]).collect())
    rows = sorted(drawn, key=lambda r: (r["draw"], r["lang"]))
    return trained([r["text"] for r in rows], [r["lang"] for r in rows], how)


def identified(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score and reliable for every row of ``docs``; null text is unknown."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [predicted(text, shared.value) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found],
                                "reliable": [x[0] != UNKNOWN and x[1] >= shared.value.least_score for x in found]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        predict, "doc_id long, lang_pred string, score double, reliable boolean")
