"""Each operator against a plain version on small rows, odd ones included. All texts are made up for the tests."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from tarmac.llm import (decontamination, language, lines, mixing, near_duplicates, pages, privacy, quality, sharding,
                        substrings)


def _words(n, seed):
    draw = random.Random(seed)
    return [f"w{draw.randrange(10_000)}" for _ in range(n)]


ODD = [(None, "no id here"), (8, None), (9, ""), (9, " \n\t ")]


def test_quality_counts_and_length_rule(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    text = "a b c d\na b c x #$\n\na b c d"
    rows = {r["doc_id"]: r for r in quality.judge(documents((1, text), (2, " ".join(_words(60, 1))), *ODD), labels).collect()}
    assert (rows[1]["n_words"], rows[1]["n_symbols"], rows[1]["n_dup_lines"]) == (13, 2, 1)
    assert rows[1]["n_repeat_words"] == 11 and not rows[1]["kept"]
    assert rows[2]["kept"] and not rows[8]["kept"] and rows[8]["n_words"] == 0


def test_quality_rules_catch_symbols_and_keep_good_documents(spark, documents):
    good = [(i, " ".join(_words(60, i))) for i in range(2000)]
    bad = [(i, " ".join(w + "###" for w in _words(60, i))) for i in range(2000, 2100)]
    labels = spark.createDataFrame([(i, int(i < 2000), 0) for i in range(0, 2100)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality.keep_good(documents(*good, *bad, *ODD), labels).collect()}
    assert kept == set(range(2000))


def test_good_documents_are_measured_in_one_pass(spark, documents, capsys):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    kept = quality.keep_good(documents((1, " ".join(_words(60, 1))), *ODD), labels)
    kept.explain(extended=True)
    # The verdict reads written measures: hashing words again for each rule and cutoff would take most of the time.
    assert "hash" not in capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].lower()
    assert [r["doc_id"] for r in kept.collect()] == [1]


def test_near_duplicates_link_copies_only(documents):
    base = _words(100, 1)
    close, far = [*base[:50], "new", *base[51:]], [x if i % 4 else "new" for i, x in enumerate(base)]
    docs = documents((5, " ".join(base)), (3, " ".join(close)), (4, " ".join(far)), (7, " ".join(base).upper()), *ODD)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {5: 3, 3: 3, 7: 3, 4: 4, 8: 8, 9: 9, None: None}
    left = near_duplicates.one_of_each(docs)
    assert Counter(r["doc_id"] for r in left.collect()) == Counter([3, 4, 8, 9, None]) and left.columns == docs.columns


def test_overlaps_survive_replaced_words(spark, documents):
    item = _words(30, 5)
    quoted = ["x" if i in (7, 15, 22) else w for i, w in enumerate(item)]
    docs = documents((1, " ".join([*_words(40, 6), *quoted, *_words(40, 7)])), (2, " ".join(_words(90, 8))), *ODD)
    items = spark.createDataFrame([(0, " ".join(item)), (1, None), (2, "")], "item_id long, text string")
    (row,) = decontamination.overlaps(docs, items).collect()
    assert (row["doc_id"], row["item_id"], row["start"], row["n_words"], row["n_equal"]) == (1, 0, 40, 30, 27)
    assert 1 not in {r["doc_id"] for r in decontamination.without_overlaps(docs, items).collect()}


def test_overlaps_are_found_wherever_words_were_replaced(spark, documents):
    item, short = _words(13, 5), [_words(n, 40 + n) for n in range(1, 13)]
    texts = [["x" if i in gone else w for i, w in enumerate(item)] for gone in combinations(range(13), 2)]
    texts += [["x" if i in gone else w for i, w in enumerate(words)] for words in short for gone in combinations(range(len(words)), len(words) // 5)]
    docs = documents(*[(i, " ".join(["before", *text, "after"])) for i, text in enumerate(texts)])
    items = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate([item, *short])], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.overlaps(docs, items).collect()} == set(range(len(texts)))


def test_overlap_is_the_longest_stretch_with_enough_equal_words():
    draw = random.Random(4)
    for _ in range(300):
        same = [draw.random() < 0.75 for _ in range(draw.randrange(1, 40))]
        doc, item = np.array([0, 0, *same], int), np.ones(len(same), int)
        longest = max([j - i for i in range(len(same)) for j in range(i + 1, len(same) + 1) if 100 * sum(same[i:j]) >= 80 * (j - i)], default=0)
        start, n, equal = decontamination._overlap(doc, item, 2, 80)
        assert n == longest and equal == doc[start: start + n].sum() and 100 * equal >= 80 * n


def test_repeated_bytes_go_from_later_documents(documents):
    passage, tail = "é" + "p" * 20 + "".join(_words(12, 3)), "".join(_words(9, 4))
    rows = {r["doc_id"]: r for r in substrings.drop_repeats(documents((2, "ab" + passage + tail), (1, passage), *ODD)).collect()}
    assert bytes(rows[2]["kept"]) == ("ab" + tail).encode() and rows[2]["n_spans"] == 1
    assert rows[1]["n_removed"] == 0 and rows[8]["n_bytes"] == 0


def test_repeated_bytes_equal_brute_force_on_variants_and_periodic_text(documents):
    draw = random.Random(9)
    base = " ".join(_words(60, 8))
    texts = {i: base[draw.randrange(90):][:draw.randrange(60, 300)] + draw.choice(["", "a" * 120, "xy" * 70]) + base[i: i + 49 + i % 3]
             for i in range(1, 40)}
    rows = {r["doc_id"]: bytes(r["kept"]).decode() for r in substrings.drop_repeats(documents(*texts.items())).collect()}
    seen = set()
    for i, text in sorted(texts.items()):
        strings = [text[p: p + 50] for p in range(len(text) - 49)]
        gone = {q for p, x in enumerate(strings) if x in seen for q in range(p, p + 50)}
        assert rows[i] == "".join(c for q, c in enumerate(text) if q not in gone)
        seen.update(strings)


def test_runs_end_with_the_columns_that_repeat_from_row_to_row(spark):
    parts = spark.createDataFrame([(7, 100, "".join(_words(60, 5)).encode())], "doc_id long, start long, bytes binary")
    runs = substrings._runs(parts, 50, 8)
    assert runs.columns == ["rank", "content", "start", "n", "doc_id"]
    assert {r["doc_id"] for r in runs.collect()} == {7} and min(r["start"] for r in runs.collect()) == 100


def test_repeated_bytes_in_rows_with_one_id_and_without_id(documents):
    passage, other = "".join(_words(30, 6)), "".join(_words(30, 7))
    docs = documents((3, other + passage), (3, other + passage), (2, passage), (2, passage + other), (None, passage), *ODD)
    rows = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode(), r["n_removed"]) for r in substrings.drop_repeats(docs).collect())
    assert rows == sorted([(3, "", len(other + passage))] * 2 + [(2, passage, 0), (2, passage + other, 0), (0, passage, 0)]
                          + [(i or 0, text or "", 0) for i, text in ODD])


def test_shared_lines_stay_in_the_largest_document(documents):
    notice = "This notice stands below every single page of it"
    docs = documents(*[(i, f"{i}\n  {notice.upper() if i % 2 else notice}") for i in range(1, 7)], *ODD)
    rows = {r["doc_id"]: r for r in lines.drop_shared_lines(docs).collect()}
    assert [rows[i]["n_dropped"] for i in range(1, 7)] == [1, 1, 1, 1, 1, 0] and rows[3]["kept_text"] == "3"
    assert (rows[8]["n_lines"], rows[8]["kept_text"]) == (1, "")


def test_mix_meets_targets_and_copy_limit(documents):
    docs = documents(*[(i, " ".join(_words(1 + i % 50, i))) for i in range(3000)], *ODD)
    taken = mixing.copies(docs).toPandas()
    assert len(taken) == 3004 and taken["copies"].max() <= 3
    for _, s in taken.groupby("source"):
        assert abs((s["copies"] * s["size"]).sum() - s["target"].iloc[0]) <= 50
    assert mixing.mixed(docs).count() == taken["copies"].sum()


def test_shards_have_near_equal_bytes_and_gapless_slots(documents):
    docs = documents(*[(i, "x" * (i % 97)) for i in range(4000)], *[(1, "same")] * 500, *ODD)
    rows = sharding.shards_of(docs, 5).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 4504 and len(sizes) == 5 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert all(sorted(s["slot"]) == list(range(len(s))) for _, s in rows.groupby("shard"))


def test_empty_tables(spark, documents):
    none = documents((1, "x")).limit(0)
    for result in (sharding.shards_of(none), mixing.copies(none), lines.drop_shared_lines(none), substrings.drop_repeats(none),
                   near_duplicates.near_duplicates(none), privacy.personal_data(none)):
        assert result.count() == 0


def test_personal_data_and_revealing_words(documents):
    lines_ = [f"{' '.join(_words(3, i))} zanzibarly wrote from ann@mail.example.com about {' '.join(_words(3, i + 500))}" for i in range(8)]
    others = [f"call +31 20 123 4567 or 10.0.0.{i} or b{i}@x.example.com now" for i in range(3000)]
    rows = {r["doc_id"]: r for r in privacy.summary(privacy.personal_data(
        documents((1, "\n".join(lines_)), (2, "zanzibarly é 4111 1111 1111 1111"), *enumerate(others, 10), *ODD))).collect()}
    assert (rows[1]["n_email"], rows[10]["n_phone"], rows[10]["n_ip"], rows[2]["n_card"]) == (8, 1, 1, 1)
    assert rows[2]["spans"] == "card:13:32,term:0:10" and rows[8]["spans"] == ""


def test_short_words_and_words_with_digits_can_reveal(documents):
    # The names, numbers and addresses are made up for the test.
    lines_ = [f"zanzibarly {'!' * 77}ann@mail.example.com Li 王伟 kq7 4711 {' '.join(_words(3, i))}" for i in range(8)]
    others = [f"b{i}@x.example.com wrote to me" for i in range(3000)]
    rows = {r["doc_id"]: r for r in privacy.summary(privacy.personal_data(
        documents((1, "\n".join(lines_)), (2, "to li, 王伟 (KQ7) 4711 kq71 ly me"), *enumerate(others, 10)))).collect()}
    assert rows[2]["spans"] == "term:3:5,term:7:9,term:11:14,term:16:20" and rows[10]["spans"] == "email:0:16"


def test_main_text_leaves_out_the_rest_of_the_page():
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>Accept</div>"
            "<article><h1>A &amp; B</h1><p>First  <b>para</b>graph.<br>More<p>Ok.</article><aside>Else</aside>"
            "<div class=comments><article>Nice!</article></div><footer>(c)</footer><script>x('<p>')</script></body></html>")
    assert pages.main_text(page) == "A & B First paragraph. More Ok."
    assert pages.main_text(None) == pages.main_text("<p") == ""


STORY = "".join(f"<p>{' '.join(_words(40, i))}</p>" for i in range(4))
STORY_TEXT = " ".join(" ".join(_words(40, i)) for i in range(4))


def test_main_text_is_found_outside_the_only_article_element():
    menu = "<ul><li><a href=x>Home</a></li><li><a href=y>News</a></li></ul>"
    page = f"<body><article><a href=z>Also read</a></article>{menu}<div>{STORY}</div>{menu}</body>"
    assert pages.main_text(page) == STORY_TEXT


def test_main_text_is_found_in_elements_named_like_something_else():
    ad = "<div class=ad>Buy now</div>"
    for start, end in (("<div class='layout has-sidebar'><article>", "</article></div>"), ("<main class='no-sidebar'>", "</main>"),
                       ("<form><input name=x><button>Go</button><article>", "</article></form>"), ("<div class='social'>", "</div>"),
                       ("<div class='with-comments'><article>", "</article></div>")):
        assert pages.main_text(f"<body>{ad}{start}{STORY}{end}{ad}</body>") == STORY_TEXT
    comments = f"<div class=comments>{STORY * 9}</div>"
    assert pages.main_text(f"<body><article>{STORY}</article>{comments}</body>") == STORY_TEXT


def test_language_is_learnt_from_subwords():
    draw = random.Random(2)
    text = lambda parts: " ".join("".join(draw.choices(parts, k=3)) for _ in range(30))
    kinds = {"aa": ["the", "ing", "ou"], "bb": ["sch", "ein", "ung"]}
    data = [(text(p), lang) for lang, p in kinds.items() for _ in range(100)]
    model = language.trained(*map(list, zip(*data, strict=True)))
    assert all(language.predicted(text(p), model)[0] == lang for lang, p in kinds.items() for _ in range(20))
    assert language.predicted("12 !", model) == language.predicted(None, model) == ("und", 0.0)


def test_rare_languages_are_learnt_from_large_tables(spark):
    common = spark.range(60_000).selectExpr("id as doc_id", "concat('the thing ', id) as text", "'aa' as lang")
    rare = spark.createDataFrame([(-1, "schein", "bb"), (-2, "ungut", "cc"), (-3, "ungern", "cc")], "doc_id long, text string, lang string")
    model = language.fitted(common.union(rare), language.Training(sample=400, per_language=50, epochs=1))
    assert model.languages == ["aa", "bb", "cc"]
