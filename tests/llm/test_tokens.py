"""Token counts and ids against the tokenizer library itself."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer as Library

from pacewise.llm.tokens import Tokenizer, count_tokens, default_tokenizer

TEXTS = [
    "",
    "a",
    "  two  spaces \n\n\n and tabs\t\t end   ",
    "It's they'll we've I'd — naïve 東京 12345 x1y2 !!! 🙂🙂",
    "before<|endoftext|>after <|endoftext|><|endoftext|> <|endof",
    "don't  stop'reading " * 60,
    "word " * 400 + "<|endoftext|>" + " tail" * 300,
    "x" * 700 + " " * 300 + "y1" * 200,
    "é́ü ß" * 150,
    "\n" * 900,
    "see below\n" + "=" * 3000 + "\nthe end " + "-" * 1500 + " of it" * 90,
]


@pytest.fixture(scope="module")
def library():
    return Library.from_file(default_tokenizer())


@pytest.mark.parametrize("chunk", [100, 257, 1000, 1 << 20])
def test_ids_equal_the_library_for_any_chunk_size(library, chunk):
    ours = Tokenizer(default_tokenizer(), chunk=chunk, overlap=70)
    for text in TEXTS:
        want = library.encode(text, add_special_tokens=False).ids
        assert ours.ids(text).tolist() == want, text[:40]
        assert ours.count(text) == len(want)


def test_long_runs_of_one_sign_take_work_in_proportion(monkeypatch):
    ours, read = Tokenizer(default_tokenizer(), chunk=1000), []
    encode = ours._encode
    monkeypatch.setattr(ours, "_encode", lambda text: read.append(len(text)) or encode(text))
    text = "a word, " * 500 + "=" * 200_000 + " a word," * 500
    assert ours.count(text) == len(encode(text))
    assert sum(read) < 5 * len(text)


def test_counts_of_odd_rows(spark, library):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(90, None, None), (0, TEXTS[0], "x"), (None, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = count_tokens(docs, default_tokenizer(), limit=300).collect()
    want = []
    for doc, text, _ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want.append((doc, len((text or "").encode()), n, n > 300))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs, default_tokenizer()).collect() == []


def test_other_tokenizer_kinds_are_refused(tmp_path):
    path = tmp_path / "other.json"
    path.write_text('{"model": {"vocab": {"a": 0}, "merges": []}, "pre_tokenizer": null}')
    with pytest.raises(ValueError):
        Tokenizer(str(path))
