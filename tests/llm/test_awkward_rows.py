"""Columns, names and markup that once misled an operator. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tarmac.llm import mixing, pages, quality, sharding


def _text(seed, n=80):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(10_000)}" for _ in range(n))


def test_rows_keep_columns_named_like_those_of_the_operators(spark):
    names = ["measures", "_w", "_n", "_key", "hash", "n", "doc", "source_size", "a.b"]
    docs = spark.createDataFrame([(i, _text(i), "en", "s", *map(str, range(len(names)))) for i in range(30)], [
        "doc_id", "text", "lang", "source", *names])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for kept in (quality.keep_good(docs, labels), mixing.mixed(docs)):
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))


@pytest.mark.parametrize("name", ["s{:02}", "https://site{:02}.example"])
def test_shards_hold_few_sources_however_their_names_begin(spark, name):
    docs = spark.createDataFrame([(i, _text(i, 20), "en", name.format(i % 40)) for i in range(4000)],
                                 "doc_id long, text string, lang string, source string")
    placed = sharding.shards_of(docs, 40).join(docs.select("doc_id", "source"), "doc_id")
    spread = placed.groupBy("source").agg(F.count_distinct("shard").alias("n")).agg(F.avg("n")).first()[0]
    assert placed.count() == 4000 and spread < 16


ARTICLE = "The committee met on Monday and, after a long debate about the harbour, agreed on the plan for the coming year. " * 4


def test_inline_marks_and_quotes_of_an_article_stay():
    html = (f"<body><nav>Home News</nav><article><p>{ARTICLE}<code>x = 1 <span class='hljs-comment'># one</span></code></p>"
            f"<p>See <a class='related' href='/b'>the earlier vote</a> too. {ARTICLE}</p>"
            f"<blockquote class='social'>We all agreed.</blockquote><div class='share'>Share this</div></article></body>")
    text = pages.main_text(html)
    assert "x = 1 # one" in text and "See the earlier vote too." in text and "We all agreed." in text
    assert "Home" not in text and "Share" not in text


def test_titles_and_short_sections_stay_without_an_article_element():
    html = (f"<body><div class='menu'>Home</div><div><h1>Harbour plan</h1></div><div><p>{ARTICLE}</p></div>"
            f"<section><p>A pause.</p></section><div><p>{ARTICLE}</p></div><div class='footer'>Imprint</div></body>")
    assert pages.main_text(html) == f"Harbour plan {ARTICLE.strip()} A pause. {ARTICLE.strip()}"
