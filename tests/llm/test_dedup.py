"""Exact, line and near deduplication and mixing against plain Python versions, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from cardlake.llm.embedding_dedup import near_vectors
from cardlake.llm.exact_dedup import exact_copies
from cardlake.llm.line_dedup import drop_repeated_lines
from cardlake.llm.mixing import mix_sources, repetition_rates
from cardlake.llm.near_dedup import near_copies

SCHEMA = "doc_id long, text string, source string, name string, version string"


def documents(spark, texts, sources=None):
    """A table with column names that the operators also use inside."""
    rows = [(i, t, (sources or {}).get(i, "a"), "x", None) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def some_texts():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    long = " ".join(rng.choices(words, k=900))
    other = long[:-1] + "!"
    shared = "a line that two documents share"
    return [(1, None), (2, ""), (3, long), (4, other), (5, long.replace(" ", "\n\t")), (6, f"{shared}\nown line number six\nshort"),
            (7, f"x\n  {shared.upper()} \nshort\n{shared}"), (8, "one two"), (9, "One  two"), (10, "é😀 " * 50), (11, "é😀 " * 50), (12, long[:-1])]


def test_exact_copies_have_one_name_whatever_the_block_size(spark):
    texts = some_texts()
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts}
    for block_chars in (7, 64, 8192):
        for row in exact_copies(documents(spark, texts), block_chars=block_chars).collect():
            group = [i for i, t in plain.items() if t == plain[row.doc_id]]
            assert (row.keep_id, row.group_size, row.kept) == (min(group), len(group), row.doc_id == min(group))
            assert row.text_sha256 == hashlib.sha256(plain[row.doc_id].encode()).hexdigest()


def test_of_rows_that_repeat_an_id_one_is_kept(spark):
    rows = exact_copies(documents(spark, [(1, "same"), (1, "same"), (None, "same")])).collect()
    assert [r.keep_id for r in rows] == [1, 1, 1] and sum(r.kept for r in rows) == 1


def test_a_line_stays_only_in_the_first_document_that_holds_it(spark):
    found = {r.doc_id: r for r in drop_repeated_lines(documents(spark, some_texts())).collect()}
    assert found[6].text == "a line that two documents share\nown line number six\nshort" and found[6].n_dropped == 0
    assert found[7].text == "x\nshort" and (found[7].n_lines, found[7].n_dropped) == (4, 2)
    assert found[1].text == "" and found[1].n_lines == 1 and found[1].name == "x"
    assert found[11].text == "" and found[10].text == "é😀 " * 50


def test_many_lines_are_cut_by_their_bitmaps(spark):
    lines = [f"line number {k:05d}" for k in range(200)]
    table = documents(spark, [(1, "\n".join(lines[::3])), (2, "\n".join(lines))])
    found = {r.doc_id: r for r in drop_repeated_lines(table).collect()}
    assert found[2].text == "\n".join(x for k, x in enumerate(lines) if k % 3)


def test_near_copies_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(2000)]
    texts = []
    for base in range(12):
        text = rng.choices(words, k=200)
        for copy in range(5):
            changed = list(text)
            for _ in range(copy * 2):
                changed[rng.randrange(200)] = "changed"
            texts.append((len(texts), " ".join(changed)))
    texts += [(100, None), (101, ""), (102, "two words"), (103, "TWO  words"), (104, texts[0][1])]

    def runs(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}

    sets, class_of = {i: runs(t) for i, t in texts}, {i: i for i, _ in texts}
    for i in sets:
        for j in sets:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                old, new = max(class_of[i], class_of[j]), min(class_of[i], class_of[j])
                class_of = {k: new if c == old else c for k, c in class_of.items()}
    found = near_copies(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == class_of
    assert all(r.kept == (r.doc_id == r.class_id) for r in found)


def test_all_links_of_a_large_group_of_near_copies_are_found(spark):
    rng = random.Random(6)
    text = [f"w{k}" for k in range(200)]
    texts = []
    for k in range(700):
        changed = text[:rng.randint(110, 200)]
        for _ in range(rng.randint(0, 3)):
            changed[rng.randrange(len(changed))] = f"changed{k}"
        texts.append((k, " ".join([*changed, f"end{k}"])))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for _, t in texts)]
    n_links, class_of = dict.fromkeys(range(len(sets)), 0), {i: i for i, _ in texts}
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared >= 0.8 * (len(a) + len(sets[j]) - shared):
                n_links[i] += 1
                n_links[j] += 1
                if class_of[i] != class_of[j]:
                    old, new = max(class_of[i], class_of[j]), min(class_of[i], class_of[j])
                    class_of = {k: new if c == old else c for k, c in class_of.items()}
    found = near_copies(documents(spark, texts)).collect()
    assert max(n_links.values()) > 300 and {r.doc_id: r.n_links for r in found} == n_links
    assert {r.doc_id: r.class_id for r in found} == class_of


def test_near_vectors_match_all_cosines(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    vectors = [(k, (centres[k % 20] + rng.normal(size=16) * 0.15).tolist()) for k in range(120)]
    vectors += [(200, vectors[0][1]), (201, None), (202, [0.0] * 16), (203, [float("nan")] * 16), (204, [1.0, None]), (205, []), (206, [1.0, 2.0])]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), recall=0.99999).collect()}
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors if i <= 200}
    for i, v in good.items():
        assert found[i].n_links == sum(float(v @ w) >= 0.9 for j, w in good.items() if j != i)
    assert all(found[i].n_links == 0 and found[i].kept and found[i].component_id == i for i in range(201, 207))


def test_very_small_and_large_vectors_link_by_their_angle(spark):
    vectors = [(1, [1e-200, 1e-200]), (2, [2e-200, 2e-200]), (3, [1e200, 1e200]), (4, [1e200, -1e200]), (5, [5e-324, 0.0]), (6, [1.7e308, 0.0])]
    schema = "vec_id long, embedding array<double>"
    found = near_vectors(spark.createDataFrame(vectors, schema), recall=0.99999).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4), 5: (1, 5), 6: (1, 5)}
    assert near_vectors(spark.createDataFrame([], schema)).collect() == []


def test_sources_are_mixed_to_their_weights(spark):
    texts = [(k, f"text {k}") for k in range(4000)]
    table = documents(spark, texts, {k: "small" for k in range(400)} | {5: None})
    weights = spark.createDataFrame([("small", 3.0), ("a", 1.0), ("absent", 1.0)], "source string, weight double")
    mixed = mix_sources(table, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"small", "a"} and abs(counts["small"] - 3000) < 250 and abs(counts["a"] - 1000) < 150
    assert sorted(mixed.collect()) == sorted(mix_sources(table, weights).collect())
    rates = {r.source: r.rate for r in repetition_rates(table, source_col="source").collect()}
    assert rates["small"] > 1 > rates["a"] and rates[None] > 1


@pytest.mark.parametrize("operator", [exact_copies, drop_repeated_lines, near_copies, mix_sources])
def test_an_empty_table_gives_an_empty_result(spark, operator):
    assert operator(documents(spark, [])).collect() == []
