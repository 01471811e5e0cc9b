"""Token counts against the library whose vocabulary files they read. All texts are made up for the tests."""

import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarmac.llm import tokens

PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
LIBRARY = Tokenizer.from_file(PATH)
MERGES = tokens.read_merges(PATH)
TEXTS = ["", " ", "don't I'LL  we've\n\n x", "<|endoftext|>", "a <|endoftext|><|endoftext|> b", "日本語 テスト ١٢٣ 🎉🎉",
         "x" * 3000, "ab " * 400_000, " \t\n" * 400_000, "\x85\x1c\x00  "]


def _expected(text):
    return len(LIBRARY.encode(text, add_special_tokens=False).ids)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abcdethinring \n'sT1,.é<|>endoftext"), max_size=80))
def test_counts_equal_the_library(text):
    assert MERGES.tokens(text) == _expected(text)


def test_every_document_is_counted_once(spark, documents):
    rows = [(i, x) for i, x in enumerate(TEXTS)] + [(None, "no id here"), (3, None), (3, "same id twice")]
    found = tokens.counted(documents(*rows), PATH, limit=5).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in found) == sorted(
        (i or 0, len((x or "").encode()), _expected(x or ""), _expected(x or "") > 5) for i, x in rows)
    assert tokens.counted(documents().limit(0), PATH).count() == 0


def test_pieces_are_forgotten_beyond_the_limit(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    merges = tokens.read_merges(PATH)
    assert merges.tokens("one two three four five six") == _expected("one two three four five six")
    assert len(merges) <= 3


def test_other_kinds_of_vocabulary_are_refused(tmp_path):
    file = tmp_path / "other.json"
    file.write_text(json.dumps({"model": {"type": "WordPiece"}, "pre_tokenizer": None, "normalizer": None}))
    with pytest.raises(ValueError):
        tokens.read_merges(str(file))
