"""The n-gram join against comparing all pairs, on small texts with many near copies."""

from __future__ import annotations

import random
import re

import pytest

from spark_insights.llm.ngram_join import _own, ngram_join

ADDED = "doc_id long, text string, id string, name string, n string, gram string"


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Chains and stars of near copies just above and below the threshold, and odd rows."""
    rng = random.Random(11)
    words = ["The", "of", "Été", "x1", "漢字"] + [f"w{i}" for i in range(300)]
    out, text = [], rng.choices(words, k=200)
    for i in range(40):
        edited = list(text)
        for at in rng.sample(range(200), rng.randint(0, 9)):
            edited[at] = rng.choice([f"n{i}", "the", "OF"])
        out.append((100 + i, " ".join(edited)))
    chain = rng.choices(words, k=150)
    for i in range(25):
        chain = [*chain[3:], f"c{i}", f"d{i}", f"e{i}"]
        out.append((300 - i, "\t".join(chain)))
    out += [(400 + i, " ".join(rng.choices(words[:8], k=rng.randint(1, 12)))) for i in range(60)]
    return [*out, (1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a B"), (6, "a b"), (None, "a b"), (7, "a"), (61, out[0][1]), (61, out[50][1]),
            (62, out[50][1]), (62, out[50][1]), (8, "y " * 5000), (9, "Y " * 9000)]


def shingles(text: str | None) -> frozenset:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[k:k + 3]) for k in range(max(len(w) - 2, min(len(w), 1))))


@pytest.mark.parametrize("percent", [90, 70])
def test_matches_all_pairs(spark, rows, percent):
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows if i is not None}
    links = [(a, b) for a, x in sets for b, y in sets if a is not None and b is not None and x and 100 * len(x & y) >= percent * len(x | y)]
    for _ in rows:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = ngram_join(spark.createDataFrame([(*r, *["clash"] * 4) for r in rows], ADDED), percent=percent)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((i, len(s), group.get(i)) for i, s in sets), key=str)
    assert 5 < len(set(group.values())) < len(group) - 20


def test_empty_table(spark):
    assert ngram_join(spark.createDataFrame([], ADDED)).count() == 0


def test_ngrams_are_exchanged_before_they_are_counted(spark):
    own = _own(spark.createDataFrame([(1, [5, 6, 7]), (2, [6, 8]), (3, [6])], "name long, grams array<long>"))
    plan = own._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning(gram"):]
    assert sorted(map(tuple, own.collect())) == [(1, 2), (2, 1)]
