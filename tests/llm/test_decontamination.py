"""Passages of benchmark items in documents, compared with a plain search.

The texts are made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest

from cardlake.llm import decontamination
from cardlake.llm.decontamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(documents, items, window):
    found = []
    for doc_id, text in documents:
        doc, hit, held = words(text), set(), set()
        for item_id, item in items:
            test = words(item)
            n = min(window, len(test))
            runs = {tuple(test[k:k + n]) for k in range(len(test) - n + 1)} if n else set()
            for k in range(len(doc) - n + 1):
                if tuple(doc[k:k + n]) in runs:
                    hit.update(range(k, k + n))
                    held.add(str(item_id))
        found.append((doc_id, len(doc), len(hit), sorted(held)))
    return sorted(found, key=repr)


def search(spark, documents, items, **more):
    docs = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, item_id string").repartition(3)
    found = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"), **more)
    rows = found.collect()
    for r in rows:
        assert r["n_hit"] == sum(s["last"] - s["first"] + 1 for s in r["spans"])
    return sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in rows), key=repr)


def made_texts(seed, items, documents):
    """Texts of few different words, so that parts of items turn up everywhere, with whole passages mixed in."""
    rng = random.Random(seed)
    vocabulary = ["a", "B", "öl", "x1", "the", "日本", "of", "É"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--", "\u007f"]) for _ in range(n))

    tests = [(i, text(rng.choice([0, 1, 4, 5, 6, 30]))) for i in range(items)]
    docs = []
    for d in range(documents):
        own = text(rng.randrange(60)).split(" ")
        own.insert(rng.randrange(len(own) + 1), rng.choice(tests)[1].upper())
        docs.append((d, " ".join(own)))
    return docs, tests


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_equals_a_plain_search_in_one_or_several_blocks(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    docs, tests = made_texts(1, 14, 80)
    assert search(spark, docs, tests, window=6) == plain(docs, tests, 6)


def test_odd_rows(spark):
    passage = " ".join(f"w{k}" for k in range(10))
    docs = [(1, None), (2, ""), (3, "?!"), (4, passage), (4, passage), (5, passage.rsplit(" ", 1)[0]), (None, "so " + passage.upper() + " end"),
            (6, passage.replace("w3", "w3x")), (7, "w" * 3_000_000 + " " + "filler words " * 400_000 + passage)]
    items = [(1, passage), (1, passage), (2, "before " + passage), (3, None), (4, ""), (None, "filler")]
    assert search(spark, docs, items) == plain(docs, [i for i in items if i[0]], 10)


def test_empty_tables(spark):
    assert search(spark, [], [(1, "a")]) == []
    assert search(spark, [(1, "a b")], []) == [(1, 2, 0, [])]
