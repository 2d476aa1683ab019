"""Each operator against a brute-force version or a round trip, on small rows with odd ones among them."""

from __future__ import annotations

import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spark_insights.llm import repeated_substrings
from spark_insights.llm.contamination import find_contamination
from spark_insights.llm.jobs import default_tokenizer
from spark_insights.llm.mixing import mix_sources, take_mixed
from spark_insights.llm.near_duplicates import near_duplicates
from spark_insights.llm.quality_model import fit_quality, score_quality
from spark_insights.llm.quality_rules import apply_rules, fit_rules
from spark_insights.llm.repeated_passages import remove_repeated_passages, repeated_around
from spark_insights.llm.repeated_substrings import remove_repeated_substrings, sort_out_copies
from spark_insights.llm.surrogates import assign_surrogates, find_entities, replace_personal_data
from spark_insights.llm.token_records import fetch_token_records, index_token_records, write_token_records
from spark_insights.llm.tool_calls import link_tool_calls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOOLS = "name string, fields array<struct<field string, type string, required boolean>>"
ADDED = "doc_id long, text string, size string, key string, found string, score string, n_words string, items string"


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Near and exact copies, shared passages, null, empty, one-word and long texts."""
    rng = random.Random(5)
    words = ["the", "of", "Été", "x1", "long-word", "漢字", "a"] + [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    out = [(i, " ".join(base[:k] + [f"n{i}"] + base[k + 1:])) for i, k in enumerate(range(0, 100, 12), 10)]
    out += [(i, "  ".join(rng.choices(words, k=rng.randint(1, 80))) + "\n") for i in range(30, 60)]
    return [*out, (1, None), (2, ""), (3, " \n "), (4, "a"), (5, "a"), (60, " ".join(base)), (60, " ".join(base)), (61, "y " * 5000)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with columns whose names clash with those the operators add."""
    return spark.createDataFrame([(*r, *["clash"] * 6) for r in rows], ADDED)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spans(items: list, length: int, hit) -> set[int]:
    return {i + k for i in range(len(items) - length + 1) if hit(tuple(items[i:i + length]), i) for k in range(length)}


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text in rows:
        w = WORD.findall(lower(text))
        sets[i] = {tuple(w[k:k + 2]) for k in range(max(len(w) - 1, min(len(w), 1)))}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = near_duplicates(docs, words=2).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["component_id"], r["n_shingles"], r["kept"]) for r in got} == {(i, group[i], len(sets[i]), group[i] == i) for i in sets}


def test_repeated_passages_match_counting(docs, rows):
    texts = [(i, WORD.findall(t or "")) for i, t in rows]
    count = Counter(tuple(w[k:k + 9]) for _, w in texts for k in range(len(w) - 8))
    want = []
    for i, w in texts:
        gone = spans(w, 9, lambda s, _: count[s] > 1)
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = [(r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in remove_repeated_passages(docs, 9).collect()]
    assert sorted(got) == sorted(want)


def test_repeated_substrings_keep_the_first(docs, rows):
    seen, want = set(), {}
    for i, text in sorted({(i, t or "") for i, t in rows}):
        data = text.encode()
        gone = spans(list(data), 40, lambda s, _: s in seen or seen.add(s))
        want[i] = (len(data), len(gone), len(gone - {k + 1 for k in gone}), bytes(b for k, b in enumerate(data) if k not in gone))
    got = remove_repeated_substrings(docs.dropDuplicates(["doc_id", "text"]), 40).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == want


def test_repeats_are_found_in_one_exchange(spark):
    rows = spark.createDataFrame([(1, 5, 7, 0), (2, 5, 7, 8), (3, 5, 9, 8), (4, 5, 0, 0), (5, 6, 7, 8)], "id int, code long, ahead int, behind int")
    found = repeated_around(rows, "code")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(r.id for r in found.collect()) == [1, 2, 3]


def test_bytes_are_kept_only_for_pieces_that_differ(spark):
    rows = [(1, 0, 5, 70), (2, 0, 5, 70), (3, 0, 6, 80), (4, 0, 6, 81), (4, 9, 6, 81), (5, 0, 7, 90)]
    pieces = spark.createDataFrame(rows, "key int, at int, anchor long, code long")
    assert sorted((r.key, r.at, r.copy) for r in sort_out_copies(pieces).collect()) == [(2, 0, True), (3, 0, False), (4, 0, False), (4, 9, True)]


def test_common_passages_make_no_large_groups(spark, monkeypatch):
    rng, groups = random.Random(8), []
    passage = "".join(rng.choices("abcdefgh ", k=90))
    rows = [(i, "".join(rng.choices("abcdefgh ", k=60)) + passage + "".join(rng.choices("abcdefgh ", k=60))) for i in range(40)]
    split = repeated_substrings.group_pieces

    def watched(*args):
        copies, apart, written = split(*args)
        groups.extend(r["count"] for r in apart.groupBy("anchor").count().collect())
        return copies, apart, written

    monkeypatch.setattr(repeated_substrings, "_GROUP_PIECES", 4)
    monkeypatch.setattr(repeated_substrings, "group_pieces", watched)
    test_repeated_substrings_keep_the_first(spark.createDataFrame(rows, "doc_id long, text string"), rows)
    assert max(groups, default=0) <= 4


def test_contamination_matches_direct_search_in_any_number_of_passes(spark, docs, rows):
    items = [("p", " ".join((rows[0][1] or "").split()[20:50])), ("q", "THE of"), ("q", "the of"), (None, "w7"), ("r", None), ("s", "")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[int, dict[tuple, set]] = {}
    for name, text in items:
        w = word.findall(lower(text))
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(n, {}).setdefault(tuple(w[k:k + n]), set()).add(name)
    want = []
    for i, text in rows:
        w, found = word.findall(lower(text)), set()
        hit = set().union(*(spans(w, n, lambda s, _, p=p: s in p and not found.update(p[s])) for n, p in windows.items()))
        want.append((i, len(w), tuple(sorted(hit)), tuple(sorted(found - {None})), bool(hit) and 20 * len(hit) >= len(w)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for at_once in (1 << 20, 10):
        got = find_contamination(docs, benchmark, bytes_per_pass=at_once).collect()
        assert sorted((r["doc_id"], r["n_words"], tuple(r["hit_at"]), tuple(r["items"]), r["contaminated"]) for r in got) == sorted(want)


def test_mix_meets_every_target(spark, rows):
    table = spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 5}") for i, t in rows], "doc_id long, text string, source string")
    mixed = mix_sources(table)
    got = mixed.toPandas()
    assert got["target"].groupby(got["source"], dropna=False).first().sum() == pytest.approx(1.5 * got["size"].sum())
    totals = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (totals["taken"] - totals["target"]).abs().max() <= 2
    assert (got["taken"] <= 2 * got["size"]).all() and sorted(got["taken"]) == sorted(mix_sources(table).toPandas()["taken"])
    assert sum(len(WORD.findall(r["text"])) for r in take_mixed(mixed).collect()) == got["taken"].sum()


def test_token_records_round_trip(spark, docs, rows, scratch):
    path = f"{scratch}/records"
    write_token_records(docs, path, default_tokenizer())
    index = index_token_records(spark, path)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = sorted((i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in rows)
    got = sorted((r["doc_id"], np.frombuffer(r["tokens"], "<u2").tolist()) for r in fetch_token_records(spark, path, index).collect())
    assert got == want
    starts = [r["start"] for r in index.orderBy("doc_id", "start").collect()]
    assert starts == [0, *np.cumsum([len(ids) for _, ids in want])[:-1].tolist()]


def test_quality_model_and_rules_on_unseen_documents(spark, small, data_dir):
    tables = [spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels")]
    model, forest = fit_quality(*tables), fit_rules(*tables)
    unseen = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet")).where("doc_id >= 1000")
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.1", "labels.parquet"))
    scored = score_quality(unseen, model).join(labels, "doc_id").toPandas()
    assert ((scored["score"] >= 0.3) == (scored["quality"] == 1)).mean() > 0.97
    ruled = apply_rules(unseen, forest).where("not base_failed").join(labels, "doc_id").toPandas()
    assert (ruled["kept"] == (ruled["quality"] == 1)).mean() > 0.97


def test_quality_of_odd_rows_and_without_labels(docs, rows):
    labels = docs.selectExpr("doc_id", "1 as quality").where("false")
    assert {r["score"] for r in score_quality(docs, fit_quality(docs, labels)).collect()} == {0.5}
    kept = apply_rules(docs, fit_rules(docs, labels)).where("kept").select("doc_id").collect()
    assert len(rows) > len(kept) > 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: a chain of three, a circle of two, faulty arguments and a lost result.
    calls = [("c", 5, "a3", "a2", "find", '{"q": "x", "n": "3"}'), ("c", 1, "a1", None, "find", '{ "q":"é", "n": 3 }'), ("c", 2, "a2", "a1", "find", "{}"),
             ("c", 2, "a2", "a1", "find", "{}"), ("d", 1, "b1", "b2", "find", "[1]"), ("d", 2, "b2", "b1", "other", None), ("d", 3, None, None, "find", "{}")]
    results = [("c", "a1", "one"), ("c", "a2", "two"), ("c", "a3", "three"), ("d", "b1", None), ("d", "zz", "lost"), ("d", None, "none")]
    tools = [("find", [("q", "string", True), ("n", "integer", False)])]
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id string, turn int, call_id string, after_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id string, call_id string, content string"),
        spark.createDataFrame(tools, TOOLS)).collect()
    apart = [r for r in linked if {"no id", "repeated id"} & set(r["errors"])]
    assert sorted((r["call_id"] or "", r["turn"] or 0, r["step"] or 0, r["errors"]) for r in apart) == [
        ("", 0, 0, ["no id"]), ("", 3, 0, ["no id", "missing q"]), ("a2", 2, 1, ["repeated id", "missing q"])]
    got = {r["call_id"]: r for r in linked if r not in apart}
    assert {k: (r["step"], r["errors"]) for k, r in got.items()} == {
        "a1": (0, []), "a2": (1, ["missing q"]), "a3": (2, ["wrong type n"]), "b1": (None, ["circle", "not an object"]),
        "b2": (None, ["circle", "no result", "unknown tool", "not an object"]), "zz": (None, ["no call"])}
    assert json.loads(got["a1"]["record"]) == {"arguments": '{"n":3,"q":"é"}', "id": "a1", "name": "find", "result": "one"}


def test_tool_call_ids_count_within_their_conversation(spark):
    # Made-up calls: three conversations, one of them unnamed, number theirs alike.
    calls = [(c, t, f"call_{t}", f"call_{t - 1}", "find", json.dumps({"q": f"{c}{t}"})) for c in ("c", "d", None) for t in (1, 2)]
    results = [(c, f"call_{t}", f"of {c}{t}") for c in ("c", "d", None) for t in (1, 2)] + [("d", "call_2", "of d2, again")]
    rows = link_tool_calls(
        spark.createDataFrame(calls, "conv_id string, turn int, call_id string, after_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id string, call_id string, content string"),
        spark.createDataFrame([("find", [("q", "string", True)])], TOOLS)).collect()
    good = {(r["conv_id"], r["turn"], r["step"]): json.loads(r["record"]) for r in rows if not r["errors"]}
    assert {k: (json.loads(r["arguments"])["q"], r["result"]) for k, r in good.items()} == {
        (c, t, t - 1): (f"{c}{t}", f"of {c}{t}") for c in ("c", "d", None) for t in (1, 2)}
    assert [(r["conv_id"], r["call_id"], json.loads(r["record"])["result"], r["errors"]) for r in rows if r["errors"]] == [
        ("d", "call_2", "of d2, again", ["repeated id"])]


def test_surrogates_are_consistent_distinct_and_shaped_alike(spark):
    # All personal data here is made up for the test.
    texts = ["Write to Jo.Li@mail.example.com or +1 (743) 555-3824.", "jo.li@mail.example.com again; Mr. Smith and Mrs. Smith", None, "", "nothing 12 here", "at 10.1.11.1"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in replace_personal_data(table, b"secret").collect()}
    assert [got[i]["n_replaced"] for i in range(6)] == [2, 3, 0, 0, 0, 1]
    assert [got[i]["text"] for i in (2, 3, 4)] == texts[2:5]
    mail = re.search(r"[\w.]+@[\w.]+", got[0]["text"])[0].rstrip(".")
    assert mail.endswith(".com") and mail in got[1]["text"] and "mail.example" not in mail
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.$", got[0]["text"]) and "555-3824" not in got[0]["text"]
    names = spark.createDataFrame([(f"man:{a}{b}",) for a in "abcdefghij" for b in "klmnopqrst"], "name string")
    chosen = assign_surrogates(names, b"secret").toPandas()
    assert len(chosen) == chosen["stand_in"].nunique() == 100


@pytest.mark.parametrize(("text", "values"), [
    # All numbers and names here are made up for the test.
    ("+44 20 7946 0958 or 020 7946 0958, 14 times", [" 20 7946 0958", "20 7946 0958"]), ("06 12 34 56 78 20", ["6 12 34 56 78"]),
    ("+49 (0)30 1234567, +4915112345678", ["30 1234567", "15112345678"]), ("8 (495) 123-45-67", [" (495) 123-45-67"]), ("612 34 56 78", ["612 34 56 78"]),
    ("+1 (017) 555-7713 190.137.223.204", [" (017) 555-7713", "190.137.223.204"]), ("(11) 91234-5678", ["(11) 91234-5678"]),
    ("on 2024-01-15 10:30, 01.02.2024 10:30, 0.1234567891, 750 000 000 and 1,234,567,890", []),
    ("John came. Mr John Smith's dog saw Smith and SMITH; smith", ["John", "John", "Smith", "Smith", "SMITH"]),
    ("Mrs. Anna-Maria O'Brien. The O'Brien", ["Anna", "Maria", "O'Brien", "O'Brien"]), ("Frau Dr. von der Leyen, Herr Łuk", ["Leyen", "Łuk"]),
    ("Mr J. R. Tolk and Mrs Li. Li", ["J", "R", "Tolk", "Li", "Li"]), ("г-н Иван Петров. Петров", ["Иван", "Петров", "Петров"]),
])
def test_personal_data_is_found_in_all_its_forms(text, values):
    assert [text[start:end] for start, end, _ in find_entities(text)] == values


def test_later_mentions_get_the_surrogate_of_the_titled_name(spark):
    # The person is made up for the test.
    table = spark.createDataFrame([(1, "Mr John Smith left. Smith, John")], "doc_id long, text string")
    row = replace_personal_data(table, b"secret").first()
    first, last = re.fullmatch(r"Mr (\w+) (\w+) left\. \2, \1", row["text"]).groups()
    assert row["n_replaced"] == 4 and not {first, last} & {"John", "Smith"}


def test_pipeline_stages_keep_the_columns(spark, small):
    assert corpus_pipeline.run(spark, small).agg({"n_tokens": "sum"}).first()[0] > 0


def test_documents_that_share_an_id_are_judged_apart(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, one, "x"), (1, two, "y"), (1, two, "y"), (2, three, "x"), (2, one, "y"), (None, three + " more", "z"), (None, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(1, one, "x"), (1, two, "y"), (2, three, "x"), (None, None, "z")}
    assert kept.count() == 4


def test_operators_accept_empty_tables(spark, docs):
    none = docs.where("false").withColumn("source", docs.text)
    benchmark = none.selectExpr("doc_id as item_id", "text")
    for result in (near_duplicates(none), remove_repeated_passages(none), remove_repeated_substrings(none), find_contamination(none, benchmark),
                   mix_sources(none), replace_personal_data(none, b"k")):
        assert result.count() == 0


def test_rule_threshold_comes_from_all_labelled_documents(spark):
    # Made-up texts: 21,000 of ordinary words, of which the last 1,000 in the order of the ids' hashes have symbols in each word.
    ids = [r["id"] for r in spark.range(21_000).orderBy(F.xxhash64("id")).collect()]
    bad = spark.createDataFrame([(i,) for i in ids[-1000:]], "doc_id long").withColumn("quality", F.lit(0))
    labels = spark.range(21_000).withColumnRenamed("id", "doc_id").join(bad, "doc_id", "left").fillna(1)
    word = F.when(F.col("quality") == 0, "#$word").otherwise("word")
    docs = labels.select("doc_id", F.array_join(F.transform(F.sequence(F.lit(10), F.lit(69)), lambda i: F.concat(word, i.cast("string"))), " ").alias("text"))
    kept = apply_rules(docs, fit_rules(docs, labels)).join(labels, "doc_id").groupBy("quality", "kept").count().collect()
    assert {tuple(r) for r in kept} == {(0, False, 1000), (1, True, 20_000)}
