"""Token ids in length-delimited binary records, with a separate offset index.

A record is: payload length (8 bytes), masked CRC-32 of those 8 bytes (4), payload,
masked CRC-32 of the payload (4), one line feed. The payload is the document id (8 bytes,
signed), the width of a token id (1 byte: 2 or 4; 0x80 is added if the document has no
id) and the token ids. All numbers are little-endian. A mask keeps checksums of data that
itself holds checksums apart.

Spark's own text writer commits the files, so retried and speculative tasks leave exactly
one copy on any file system. File names ascend with the document ids.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spark_insights.llm.storage import materialise
from spark_insights.llm.words import NOT_SPACE, Words, byte_set, slices, span_hashes, text_bytes

_MORE_WHITE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LETTERS = byte_set(range(0x41, 0x5B), range(0x61, 0x7B))
_MARKS = byte_set(range(0x21, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x7F))
#: Bounds of a Python worker's memory: encoded pieces it keeps, and pieces it encodes at once.
_KNOWN_PIECES, _PIECES_AT_ONCE = 750_000, 5_000


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


class Encoder:
    """Encodes whole texts, each distinct piece of them once.

    A byte-level tokenizer never joins a character to white space after it, nor a letter to
    a mark after it, so a text may be cut there and gives the same ids. Texts with white space
    beyond ASCII or names of added tokens, and all texts if the tokenizer is of another kind, are
    encoded uncut.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        settings = json.loads(self.tokenizer.to_str())
        split = settings["pre_tokenizer"] or {}
        self.cuts = split.get("type") == "ByteLevel" and not split["add_prefix_space"] and split["use_regex"] \
            and not settings["normalizer"]
        self.uncut = "|".join([_MORE_WHITE_SPACE, *(re.escape(t["content"]) for t in settings["added_tokens"])])
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.new_line = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.forget()

    def pieces(self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
        starts = ~NOT_SPACE[data]
        starts[1:] = starts[1:] & NOT_SPACE[data[:-1]] | _MARKS[data[1:]] & _LETTERS[data[:-1]]
        uncut = pc.fill_null(pc.match_substring_regex(texts, self.uncut), False).to_numpy(zero_copy_only=False) | (not self.cuts)
        for t in np.flatnonzero(uncut):
            starts[offsets[t]:offsets[t + 1]] = False
        starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        at = np.flatnonzero(starts)
        return Words(at, np.append(at[1:], len(data))[:len(at)], np.searchsorted(at, offsets)), uncut

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, ``lined`` ones first, and the number of each.

        Lined pieces are words after one space. As lines of one text they keep their ids,
        and one call encodes thousands.
        """
        kind, parts, sizes = f"<u{self.width}", [], []
        for at in range(0, int(lined.sum()), _PIECES_AT_ONCE):
            first, last = (x[lined][at:at + _PIECES_AT_ONCE] for x in (starts, ends))
            size = last - first + 1
            after = np.cumsum(size)
            take = np.repeat(first - after + size, size) + np.arange(after[-1])
            take[after - 1] = 0
            text = data[take]
            text[after - 1] = 0x0A
            ids = np.array(self.tokenizer.encode_batch_fast([text.tobytes().decode()], add_special_tokens=False)[0].ids, kind)
            line_ends = ids == self.new_line
            sizes.append(np.diff(np.flatnonzero(line_ends), prepend=-1) - 1)
            parts.append(ids[~line_ends])
        others = [data[a:b].tobytes().decode() for a, b in zip(starts[~lined], ends[~lined], strict=True)]
        for coded in self.tokenizer.encode_batch_fast(others, add_special_tokens=False):
            parts.append(np.array(coded.ids, kind))
            sizes.append([len(parts[-1])])
        return np.concatenate([np.zeros(0, kind), *parts]), np.concatenate([np.zeros(0, np.int64), *sizes]).astype(np.int64)

    def learn(self, codes: np.ndarray, pool: np.ndarray, sizes: np.ndarray) -> None:
        """Add encoded pieces to the known ones, which stay sorted by hash."""
        at = len(self.pool) + np.cumsum(sizes) - sizes
        codes, at, sizes = (np.concatenate(x) for x in ((self.codes, codes), (self.at, at), (self.sizes, sizes)))
        order = np.argsort(codes, kind="stable")
        self.codes, self.at, self.sizes, self.pool = codes[order], at[order], sizes[order], np.concatenate([self.pool, pool])

    def forget(self) -> None:
        self.codes, self.at, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, f"<u{self.width}")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids and the offset of each text's first; null and empty texts have none."""
        data, offsets = text_bytes(texts)
        found, uncut = self.pieces(texts, data, offsets)
        codes, one, which = np.unique(span_hashes(data, found.starts, found.ends), return_index=True, return_inverse=True)
        if len(self.codes) > _KNOWN_PIECES:
            self.forget()
        place = np.searchsorted(self.codes, codes)
        new = np.append(self.codes, np.uint64(0))[place] != codes
        new |= place == len(self.codes)
        if new.any():
            starts, ends = found.starts[one[new]], found.ends[one[new]]
            second = data[np.minimum(starts + 1, len(data) - 1)]
            lined = (data[starts] == 0x20) & (ends - starts > 1) & NOT_SPACE[second] & ~uncut[np.searchsorted(offsets, starts, "right") - 1]
            self.learn(np.concatenate([codes[new][lined], codes[new][~lined]]), *self.encode_pieces(data, starts, ends, lined))
            place = np.searchsorted(self.codes, codes)
        start, length = self.at[place][which], self.sizes[place][which]
        total = np.concatenate([[0], np.cumsum(length)])
        return self.pool[np.repeat(start - total[:-1], length) + np.arange(total[-1])], total[found.first]


_encoders: dict[str, Encoder] = {}


def _records(tokenizer_file: str, end_id: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.setdefault(tokenizer_file, None) or Encoder(tokenizer_file)
        _encoders[tokenizer_file] = encoder
        end = b"" if end_id is None else end_id.to_bytes(encoder.width, "little")
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                ids, first = encoder.encode(part.column("text"))
                records = []
                for t, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    head = struct.pack("<qB", doc_id or 0, encoder.width | (0x80 if doc_id is None else 0))
                    payload = head + ids[first[t]:first[t + 1]].tobytes() + end
                    length = struct.pack("<Q", len(payload))
                    records.append(b"".join([length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))]))
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
    return run


def write_token_records(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = 0) -> None:
    """Encode every whole text of ``docs`` and write records in ascending ``doc_id`` order to ``path``.

    ``end_id`` closes each document. Null and empty texts give a record with that id only;
    rows without an id come first, repeated ids are ordered by text. ``path`` must be new;
    ``tokenizer_file`` must exist on all executors. Other columns are ignored.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_records(tokenizer_file, end_id), "record binary") \
        .select(F.col("record").cast("string")).write.option("compression", "none").option("lineSep", "\n").text(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column("file"), batch.column("content"), strict=True):
            content, at, before, rows = memoryview(content.as_buffer()), 0, 0, []
            while at < len(content):
                size, crc = struct.unpack_from("<QI", content, at)
                payload = content[at + 12:at + 12 + size]
                if masked_crc(content[at:at + 8]) != crc or masked_crc(payload) != struct.unpack_from("<I", content, at + 12 + size)[0]:
                    raise ValueError(f"{name}: damaged record at byte {at}")
                doc_id, width = struct.unpack_from("<qB", payload)
                ids = np.frombuffer(payload[9:], f"<u{width & 0x7F}")
                rows.append((None if width & 0x80 else doc_id, at, size + 17, before, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                before += len(ids)
                at += size + 17
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(rows), pa.string()), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["file", "doc_id", "offset", "length", "before", "n_tokens", "ids_crc32"])


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path) \
        .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")


def index_token_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, read from the files with all checksums verified.

    Columns: ``file``, ``doc_id``, ``offset`` and ``length`` in bytes, ``start`` (token ids
    of all records before it), ``n_tokens`` and ``ids_crc32`` (of the ids as unsigned 32-bit
    numbers). Save it beside the records for reads in any order.
    """
    rows = materialise(_files(spark, path).mapInArrow(
        _read, "file string, doc_id long, offset long, length long, before long, n_tokens long, ids_crc32 long"), "token-index")
    earlier = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(earlier, F.lit(0)).alias("file_start"))
    return rows.join(starts, "file").select("file", "doc_id", "offset", "length", (F.col("file_start") + F.col("before")).alias("start"),
                                            "n_tokens", "ids_crc32")


def fetch_token_records(spark: SparkSession, path: str, index: DataFrame) -> DataFrame:
    """The records that rows of ``index`` point to, as ``doc_id`` and ``tokens`` (their bytes).

    Pass any part of the index, such as one hash bucket of a shuffled epoch.
    """
    tokens = F.substring("content", F.col("offset").cast("int") + 22, F.col("length").cast("int") - 26)
    return index.select("file", "doc_id", "offset", "length").join(_files(spark, path), "file").select("doc_id", tokens.alias("tokens"))
