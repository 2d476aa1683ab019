"""The alignment of two tokenizers against aligning every whole text and counting in memory."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spark_insights.llm import token_alignment as module
from spark_insights.llm.token_alignment import align_tokenizers

SCHEMA = "doc_id long, text string, spill long, run string, n_a string, place string"


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Many scripts and kinds of white space, special names as text, and odd rows."""
    rng = random.Random(2)
    parts = ["the", "alignment", "unbelievable", "Été", "漢字かな", "🙂🙂", "x=1;\r\n", "\n\n", "\t", "  ", "   ", "über-straße", "Привет", "1234567",
             "<|endoftext|>", "<s>", "can't", " ", "　b", "a\x00b", "http://a.b/c?d=e", "..."]
    out = [(i, "".join(rng.choice(parts) + rng.choice(["", " ", " ", "\n", " \n "]) for _ in range(rng.randint(1, 40)))) for i in range(150)]
    return [*out, (200, None), (201, ""), (202, " "), (203, "\n"), (204, "a▁b c"), (None, out[0][1]), (1, out[1][1]), (1, "other"), (205, "a " * 9000),
            (206, "ab" * 4000), (207, "foo "), (208, " \n foo")]


def brute_force(rows: list, files: tuple[str, str]) -> list[tuple]:
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    aligned = []
    for _, text in rows:
        whole = (" " + text).encode() if text else b""
        ids = (a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        sides = []
        for side, values in zip(ids, (module.byte_level_values, None), strict=True):
            tokens = [values(a.id_to_token(i)) if values else bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                      else b.id_to_piece(i).replace("▁", " ").encode() for i in side]
            sides.append((side, [sum(map(len, tokens[:k + 1])) for k in range(len(tokens))] if len(tokens) < 500 else _ends(tokens), b"".join(tokens)))
        if not text or sides[0][2] != whole or sides[1][2] != whole:
            aligned.append([])
            continue
        cuts = sorted(set(sides[0][1]) & set(sides[1][1]))
        aligned.append([tuple([i for i, e in zip(side, ends, strict=True) if low < e <= high] for side, ends, _ in sides)
                        for low, high in zip([0, *cuts[:-1]], cuts, strict=True)])
    links = [Counter((x, y) for g in groups for x in g[0] for y in g[1]) for groups in aligned]
    count = Counter(pair for found in links for pair in found)
    top: dict[int, int] = defaultdict(int)
    for (x, _), n in count.items():
        top[x] = max(top[x], n)
    return [(i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), found.total(),
             sum(n for p, n in found.items() if count[p] == top[p[0]]), sum(n * count[p] for p, n in found.items()),
             sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups).encode()).hexdigest() if groups else "")
            for (i, _), groups, found in zip(rows, aligned, links, strict=True)]


def _ends(tokens: list[bytes]) -> list[int]:
    at, out = 0, []
    for t in tokens:
        at += len(t)
        out.append(at)
    return out


@pytest.mark.parametrize("small_parts", [False, True])
def test_matches_whole_texts(spark, rows, files, monkeypatch, small_parts):
    if small_parts:
        for name, value in (("RECORDS_PER_SPILL", 50), ("RUNS_AT_ONCE", 3), ("KNOWN_PIECES", 20)):
            monkeypatch.setattr(module, name, value)
        use = rows[:60]
        monkeypatch.setattr(module, "slices", lambda batch, column, size: (batch.slice(i, 4) for i in range(0, batch.num_rows, 4)))
    else:
        use = rows
    table = spark.createDataFrame([(*r, 7, *["clash"] * 3) for r in use], SCHEMA)
    got = sorted(map(tuple, align_tokenizers(table, *files).collect()), key=str)
    for x, y in zip(got, sorted(brute_force(use, files), key=str), strict=True):
        assert x == (*y[:7], y[7])


def test_runs_keep_their_records():
    import numpy as np

    keys = np.sort(np.random.default_rng(1).integers(0, 2**64, 1000, np.uint64, endpoint=False))
    links = np.arange(1000) * 2**40
    again = module.unpack(module.pack(keys, links))
    assert (again[0] == keys).all() and (again[1] == links).all()


def test_empty_table(spark, files):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), *files).count() == 0
