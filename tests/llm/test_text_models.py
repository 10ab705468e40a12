"""Tokenizer round trips, personal data, language, toxicity and page extraction on made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.llm import bpe
from cardlake.llm.html_text import _features, extract_main_text, main_texts, page_blocks, trained_labeller
from cardlake.llm.language import codewords, decode, identify_languages
from cardlake.llm.privacy import KINDS, find_personal_data, remove_personal_data
from cardlake.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("alphabet", ["abcdefgh", "a", "é!'s", "0123", "ΣσÁé", "<|endoftext|>"])
def test_a_long_word_is_encoded_as_in_one_go(tokenizer, alphabet):
    rng = random.Random(2)
    word = "".join(rng.choices(alphabet, k=5000))
    assert bpe.encode_long_word(tokenizer, word, piece=300) == tokenizer.encode(word, add_special_tokens=False).ids


def test_texts_are_encoded_and_decoded_as_by_the_tokenizer(spark, tokenizer):
    texts = [None, "", " ", "Don't\n\nstop, É́ 12 <|endoftext|>x", "tab\tand space ", "long" * 2000 + " end", "a\x1cb ́c"]
    table = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], SCHEMA)
    for row in bpe.encode_texts(table).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_personal_data_is_found_and_so_is_the_name_that_gives_it_away(spark):
    # Names, addresses and numbers are made up for the test.
    rows = [(k, f"Please write to Zaphira at box@mail.example.org about it", None, None) for k in range(8)]
    rows += [(k, f"please write about it to number {k}", None, None) for k in range(20, 60)]
    rows += [(100, "ip 10.0.0.256 and 10.0.0.7, card 4111 1111 1111 1111 not 4111 1111 1111 1112, call +44 (20) 7946-0958 😀 a@b.c", None, None), (101, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: [(KINDS[k], s, e) for s, k, e in r.spans] for r in find_personal_data(table).collect()}
    text = dict((r[0], r[1]) for r in rows)
    assert [(k, text[100][s:e]) for k, s, e in found[100]] == [
        ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946-0958"), ("email", "a@b.c")]
    assert [(k, text[0][s:e]) for k, s, e in found[0] if k == "email" or "Z" in text[0][s:e]] == [("term", "Zaphira"), ("email", "box@mail.example.org")]
    assert found[20] == [] and found[101] == []
    clean = {r.doc_id: r.text for r in remove_personal_data(table).collect()}
    assert "Zaphira" not in clean[0] and "[email]" in clean[0] and clean[20] == text[20] and clean[101] == ""


def test_a_name_far_from_the_address_it_gives_away_is_removed_everywhere(spark):
    # Names and addresses are made up for the test.
    filler = "please write about it to number one " * 10
    rows = [(k, f"Zaphira {filler} other{k}@mail.example.org {filler} ZAPHIRA {filler} box@mail.example.org", None, None) for k in range(8)]
    rows += [(k, filler, None, None) for k in range(20, 60)]
    clean = {r.doc_id: r.text for r in remove_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(clean[k] == f" {filler} [email] {filler}  {filler} [email]" for k in range(8)) and clean[20] == filler


def test_a_short_name_gives_an_address_away_too(spark):
    # Names and addresses are made up for the test.
    rows = [(k, "please write to Li or 李 about it: box@mail.example.org", None, None) for k in range(8)]
    rows += [(k, "please write to me or us about it", None, None) for k in range(20, 60)]
    clean = {r.doc_id: r.text for r in remove_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert clean[0] == "please write to  or  about it: [email]" and clean[20] == rows[-1][1]


def words_of(letters: str, seed: int, n: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_languages_are_told_apart_on_held_out_texts(spark):
    letters = {"aa": "abcdeé", "bb": "fghijü", "cc": "abklmn", "dd": "opqrst", "ee": "eiourn"}
    rows = [(k, words_of(letters[lang], k), lang, "x") for k, lang in enumerate(list(letters) * 30)]
    rows += [(900, None, "aa", None), (901, "12 34!", "bb", None), (902, words_of("fghijü", 902), None, None)]
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 3 != 0).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang, _ in rows[:150] if i % 3 == 0]) > 0.95
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred == "bb"


def test_codewords_outvote_a_wrong_bit():
    codes = codewords(20)
    assert len({tuple(c) for c in codes}) == 20
    wrong = codes * 3
    wrong[:, 0] *= -1
    assert decode(wrong, codes)[0].tolist() == list(range(20))


def test_toxic_texts_score_higher_on_held_out_rows(spark):
    # The insults are made up for the test.
    rng = random.Random(4)
    rows, labels = [], []
    for k in range(600):
        words = words_of("abcdefghijklmnop", k, rng.randint(20, 80)).split()
        if toxic := k % 6 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["vileword", "foulmouth", "grimescum"]))
        rows.append((k, " ".join(words), None, None))
        labels.append((k, int(toxic)))
    rows.append((999, None, None, None))
    table, marks = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in score_toxicity(table, marks, F.col("doc_id") % 5 != 0).collect()}
    held_out = [(found[k] >= 0.5) == bool(toxic) for k, toxic in labels if k % 5 == 0]
    assert np.mean(held_out) > 0.95 and found[999] < 0.5
    assert {r.score for r in score_toxicity(table, marks.where("toxic = 0")).collect()} == {0.0}


def test_the_main_text_of_a_page_is_extracted(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a><li><a>News</a></ul></nav>
      <div class="cookie-notice">We use cookies.</div><article><h1>Big&nbsp;title</h1><p>First <b>bo</b>ld, x &lt; y.<p>Second
      paragraph<script>var a="</p>"</script></article><div class="comments"><p>Great post!</p></div><footer>&copy; me</footer>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<nav><a>Home</a></nav>")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, text string, html string")).collect()}
    assert found == {1: "Big title First bold, x < y. Second paragraph", 2: "", 3: "", 4: ""}


def test_articles_with_unusual_class_names_are_kept():
    text = "This is the first paragraph of a longer text about rivers, and it says how they flow to the sea."
    names = ["lesson", "product", "prose", "content", "post", "recipe", "chapter"]
    pages = [f"<body><nav><a>Home</a></nav><div class={name}><h1>Rivers</h1><p>{text}</p><p>{text}</p></div><footer>Legal</footer>" for name in names]
    assert main_texts(trained_labeller(), pages) == [f"Rivers {text} {text}"] * len(names)


def test_a_block_is_described_by_all_its_words():
    start = "word " * 60
    one, other = (_features((("p",), f"{start}{end * 60}end", False)) for end in ("some ", "else "))
    assert (one != other).any()


def test_empty_tables_give_empty_results(spark):
    table, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, toxic int")
    for found in (bpe.encode_texts(table), find_personal_data(table), identify_languages(table), score_toxicity(table, labels)):
        assert found.collect() == []


def test_a_head_that_is_not_closed_ends_where_the_body_begins():
    for begin in ("<body>", "<p>", ""):
        blocks = page_blocks(f"<html><head><title>no</title><script>no</script><meta charset=utf-8>\n{begin}An article.")
        assert [text for _, text, _ in blocks] == ["An article."]
