"""The piecewise encoder against encoding whole texts, with names of special tokens among them."""

from __future__ import annotations

import pyarrow as pa
from tokenizers import Tokenizer

from spark_insights.llm.jobs import default_tokenizer
from spark_insights.llm.token_records import Encoder


def test_names_of_special_tokens_get_their_ids():
    texts = ["x <|endoftext|> y", "plain text, twice", "<|endoftext|>", "<|endoftext", None, "", "a<|endoftext|><|endoftext|> b\n"]
    whole = Tokenizer.from_file(default_tokenizer())
    ids, first = Encoder(default_tokenizer()).encode(pa.array(texts))
    got = [ids[x:y].tolist() for x, y in zip(first[:-1], first[1:], strict=True)]
    assert got == [whole.encode(t, add_special_tokens=False).ids if t else [] for t in texts]
    assert len(got[0]) == 4
