"""Phrases of made-up texts, compared with counting every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cardlake.llm import collocations
from cardlake.llm.collocations import mine_phrases

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(rows, least, phrases=2000, longest=5):
    runs, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            runs[lang].update(tuple(words[k:k + m]) for m in range(1, longest + 1) for k in range(len(words) - m + 1))
    found = []
    for lang, f in runs.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in often.items():
            if any(len(q) > len(p) and b >= a and any(q[k:k + len(p)] == p for k in range(len(q))) for q, b in often.items()):
                continue
            score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, n[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:phrases], 1)]
    return sorted(found)


def mined(spark, rows, **more):
    df = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, word string, n int")
    found = mine_phrases(df.repartition(3), **more)
    assert found.columns == COLUMNS
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("bits", [26, 8])
def test_equals_counting_every_run(spark, monkeypatch, bits):
    monkeypatch.setattr(collocations, "BITS", bits)
    monkeypatch.setattr(collocations, "SLICE_BYTES", 1000)
    rng = random.Random(5)
    vocabulary = ["New", "york", "öl", "the", "日本", "a|b", "x y"]
    passage = "one two three four five six seven"

    def text():
        parts = [rng.choice(vocabulary) + rng.choice([" ", " ", " \t ", ", ", "\n", ".", "\r\n"]) for _ in range(rng.randrange(80))]
        return "".join(parts) + rng.choice(["", passage, passage[4:], "the " * 30])

    rows = [(text(), rng.choice(["en", "en", "de", None, "und"])) for _ in range(150)]
    assert mined(spark, rows, least=12) == plain(rows, 12)
    assert mined(spark, rows, least=12, phrases=3, longest=3) == plain(rows, 12, 3, 3)


def test_odd_rows(spark):
    long = " ".join(["b c"] * 100_000)
    rows = [(None, "en"), ("", "en"), (" \t", None), (".,;", "en"), ("d e", "en"), ("d e", "en"), (long, "en"), ("lonely", "fr")]
    assert mined(spark, rows, least=2) == plain(rows, 2)
    assert mined(spark, []) == [] == mined(spark, rows[:4])


def test_a_frequent_phrase_is_looked_up_in_one_part(spark, monkeypatch):
    looked_up, frame = [], type(spark.range(1))
    given = frame.mapInArrow

    def noted(df, *args, **more):
        rows = given(df, *args, **more)
        if "a" in rows.columns:
            looked_up.append(rows.count())
        return rows

    monkeypatch.setattr(frame, "mapInArrow", noted)
    rows = [("one two three four", "en")] * 30
    assert mined(spark, rows, least=2, longest=3) == plain(rows, 2, longest=3)
    assert looked_up == [3, 2]
