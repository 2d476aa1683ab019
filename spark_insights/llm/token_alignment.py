"""Alignment of two tokenizers over a corpus: which token ids cover the same bytes, and how often.

Both tokenizers encode every text. Where a token of each ends at the same byte, the text is
cut; tokens between two cuts form a group, and every token of one side is linked to every
token of the other side in its group. A pair of ids counts once per document.

Counting works with external runs. Tasks collect records (pair, document, number of links),
sort them, and spill them as compressed runs, dealt by the first side's id. Runs of one deal
are merged with a heap, which counts the documents of each pair. Since records are in order of
the first side's id, its most frequent pairs are known before the runs are streamed once more
to add up each document's share. No task ever holds more than some runs and one deal's pairs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spark_insights.llm.storage import discard, materialise
from spark_insights.llm.words import NOT_SPACE, byte_set, slices, span_hashes, text_bytes

#: A record's key: deal and id of the first side, id of the second side, number of the document in its run.
DEAL_BITS, ID_BITS, DOC_BITS = 5, 21, 22
#: Records that a task collects before it spills them, and runs that are merged at once.
RECORDS_PER_SPILL, RUNS_AT_ONCE = 1_500_000, 128
#: Pieces of text whose alignment a task keeps, and the bytes of their groups.
KNOWN_PIECES, KNOWN_BYTES = 300_000, 32 << 20
#: Words that one call encodes.
LINES_AT_ONCE = 5_000

#: White space beyond ASCII.
_MORE_WHITE_SPACE = "[" + "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])) + "]"
_OPENS = byte_set(0x20, 0x0A)
_TOTALS = ["n_a", "n_b", "n_groups", "n_links"]


@lru_cache(1)
def _byte_level_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, and those from U+0100 on for all
    other bytes in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted({*range(256)} - {*printable})
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_level_values(entry: str) -> bytes:
    return bytes(map(_byte_level_characters().__getitem__, entry))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all spans' members, one span after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Entries:
    """Byte strings by number, kept end to end."""

    def __init__(self, values: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(values), np.uint8)
        self.sizes = np.array([len(v) for v in values], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, which: np.ndarray) -> np.ndarray:
        return self.data[spans(self.starts[which], self.sizes[which])]


class Tokens(NamedTuple):
    """Token ids of consecutive pieces of text."""

    ids: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, parts: list[list[int]]) -> Tokens:
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        return cls(np.fromiter(chain.from_iterable(parts), np.int64, int(sizes.sum())), np.repeat(np.arange(len(parts)), sizes))

    def spell(self, entries: Entries, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Per piece, whether its tokens' bytes are the piece itself."""
        fits = np.bincount(self.piece, entries.sizes[self.ids], len(sizes)) == sizes
        wrong = entries.join(self.ids[fits[self.piece]]) != data[np.repeat(fits, sizes)]
        return fits & (np.bincount(np.repeat(np.arange(len(sizes)), sizes * fits)[wrong], minlength=len(sizes)) == 0)


def group_tokens(a: Tokens, b: Tokens, bytes_a: Entries, bytes_b: Entries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The group of every token of both sides, and the piece of every group.

    Both sides must spell the same text. A group ends wherever tokens of both sides end.
    """
    ends_a, ends_b = np.cumsum(bytes_a.sizes[a.ids]), np.cumsum(bytes_b.sizes[b.ids])
    last_a, last_b = (y[np.searchsorted(y, x)] == x if len(x) else np.zeros(0, bool) for x, y in ((ends_a, ends_b), (ends_b, ends_a)))
    return np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b, a.piece[last_a]


def link_groups(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per piece and pair of ids, in order: the piece, the pair and how often it is linked."""
    low = np.uint64(32)
    (of_a, times_a), (of_b, times_b) = (_sum_sorted(g.astype(np.uint64) << low | t.ids.astype(np.uint64), np.ones(len(g), np.int64))
                                        for g, t in ((group_a, a), (group_b, b)))
    first_b = np.searchsorted(of_b >> low, np.arange(len(piece) + 1, dtype=np.uint64))
    group = (of_a >> low).astype(np.int64)
    many = first_b[group + 1] - first_b[group]
    one, other = np.repeat(np.arange(len(of_a)), many), spans(first_b[group], many)
    ids_a, ids_b = of_a & np.uint64((1 << 32) - 1), of_b & np.uint64((1 << 32) - 1)
    dealt = (ids_a & np.uint64((1 << DEAL_BITS) - 1)) << np.uint64(ID_BITS - DEAL_BITS) | ids_a >> np.uint64(DEAL_BITS)
    pairs = piece[group][one].astype(np.uint64) << np.uint64(2 * ID_BITS) | dealt[one] << np.uint64(ID_BITS) | ids_b[other]
    pairs, links = _sum_sorted(pairs, times_a[one] * times_b[other])
    return (pairs >> np.uint64(2 * ID_BITS)).astype(np.int64), pairs & np.uint64((1 << 2 * ID_BITS) - 1), links


class Aligner:
    """Aligns texts piece by piece, each distinct piece once.

    Neither tokenizer joins a character to a space or line feed after it, so texts may be cut
    there. Texts with white space beyond ASCII, and all texts if the vocabularies do hold
    such tokens, are aligned uncut.
    """

    def __init__(self, file_a: str, file_b: str) -> None:
        self.a, self.b = Tokenizer.from_file(file_a), SentencePieceProcessor(model_file=file_b)
        self.a.encode_special_tokens = True
        entries = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = Entries([byte_level_values(self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())])
        self.bytes_b = Entries([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(entries)])
        self.numbers = Entries([b"%d," % i for i in range(max(len(self.bytes_a.sizes), len(entries)))])
        settings = json.loads(self.a.to_str())
        split = settings["pre_tokenizer"] or {}
        self.cuts = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not settings["normalizer"] \
            and not any(re.search("[^\\s▁][\n▁]", p) for p in entries)
        self.line_end = self.a.encode("\n", add_special_tokens=False).ids[0]
        self.after = len(self.b.encode("x"))
        self.known: dict[int, int] = {}
        self.groups: list[bytes] = []
        self.totals, self.uses, self.sizes = np.zeros((0, 4), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pairs, self.links = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def encode(self, words: list[str], others: list[str]) -> tuple[Tokens, Tokens]:
        """Tokens of both sides for words after one space, then for other pieces.

        As lines of one text, words keep their ids, and one call encodes thousands. The other
        tokenizer puts a space before each text by itself, so a piece that starts without
        one follows a letter, whose tokens go.
        """
        ids, piece = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(words), LINES_AT_ONCE):
            found = np.array(self.a.encode_batch_fast([" " + "\n ".join(words[at:at + LINES_AT_ONCE])], add_special_tokens=False)[0].ids, np.int64)
            ends = found == self.line_end
            ids.append(found[~ends])
            piece.append(at + np.cumsum(ends)[~ends])
        rest = Tokens.of([e.ids for e in self.a.encode_batch_fast(others, add_special_tokens=False)])
        own = [t[0] == " " and len(t) > 1 for t in others]
        coded = self.b.encode([*words, *[t[1:] if o else "x" + t for t, o in zip(others, own, strict=True)]], num_threads=1)
        for i, o in enumerate(own, len(words)):
            coded[i] = coded[i] if o else coded[i][self.after:]
        return Tokens(np.concatenate([*ids, rest.ids]), np.concatenate([*piece, rest.piece + len(words)])), Tokens.of(coded)

    def learn(self, codes: np.ndarray, data: np.ndarray, begins: np.ndarray, ends: np.ndarray, is_word: np.ndarray) -> None:
        """Align new pieces. Those whose bytes a tokenizer changes have no tokens."""
        order = np.argsort(~is_word, kind="stable")
        codes, begins, sizes, n = codes[order], begins[order], (ends - begins)[order], len(codes)
        text = data[spans(begins, sizes)]
        parts = [text[x:y].tobytes().decode() for x, y in zip((np.cumsum(sizes) - sizes).tolist(), np.cumsum(sizes).tolist(), strict=True)]
        words = int(is_word.sum())
        a, b = self.encode([p[1:] for p in parts[:words]], parts[words:])
        whole = a.spell(self.bytes_a, text, sizes) & b.spell(self.bytes_b, text, sizes)
        a, b = (Tokens(t.ids[whole[t.piece]], t.piece[whole[t.piece]]) for t in (a, b))
        group_a, group_b, piece = group_tokens(a, b, self.bytes_a, self.bytes_b)
        linked, pairs, links = link_groups(a, b, group_a, group_b, piece)

        sides = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(sides, kind="stable")
        sides, ids = sides[order], np.concatenate([a.ids, b.ids])[order]
        listed, after = self.numbers.join(ids), np.cumsum(self.numbers.sizes[ids])
        last = np.append(sides[1:] != sides[:-1], True)[:len(sides)]
        listed[after[last] - 1] = np.where(sides[last] % 2, ord(";"), ord("|"))
        stops = np.cumsum(np.bincount(piece[sides // 2], self.numbers.sizes[ids], n).astype(np.int64)).tolist()
        listed = listed.tobytes()

        self.known.update(zip(codes.tolist(), range(len(self.groups), len(self.groups) + n), strict=True))
        self.groups += [listed[x:max(x, y - 1)] for x, y in zip([0, *stops], stops, strict=False)]
        totals = [np.bincount(p, w, n).astype(np.int64) for p, w in ((a.piece, None), (b.piece, None), (piece, None), (linked, links))]
        self.totals = np.concatenate([self.totals, np.stack(totals, axis=1)])
        self.sizes = np.concatenate([self.sizes, np.bincount(linked, minlength=n)])
        self.uses = np.concatenate([self.uses, np.zeros(n, np.int64)])
        self.pairs, self.links = np.concatenate([self.pairs, pairs]), np.concatenate([self.links, links])

    def forget_rare(self) -> None:
        """Once too many pieces are known, keep only those met again since the last time."""
        if len(self.groups) <= KNOWN_PIECES and sum(map(len, self.groups)) <= KNOWN_BYTES:
            return
        keep = self.uses > 1
        keep[np.cumsum(keep) > KNOWN_PIECES // 2] = False
        number = (np.cumsum(keep) - 1).tolist()
        self.known = {code: number[i] for code, i in self.known.items() if keep[i]}
        self.groups = [g for g, k in zip(self.groups, keep, strict=True) if k]
        held = np.repeat(keep, self.sizes)
        self.pairs, self.links = self.pairs[held], self.links[held]
        self.totals, self.sizes, self.uses = self.totals[keep], self.sizes[keep], np.zeros(int(keep.sum()), np.int64)

    def pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Every piece's number among the known ones, and each text's first piece."""
        data, offsets = text_bytes(texts)
        starts = np.zeros(len(data), bool)
        starts[1:] = _OPENS[data[1:]] & NOT_SPACE[data[:-1]]
        uncut = pc.fill_null(pc.match_substring_regex(texts, _MORE_WHITE_SPACE), False).to_numpy(zero_copy_only=False) | (not self.cuts)
        for t in np.flatnonzero(uncut):
            starts[offsets[t]:offsets[t + 1]] = False
        starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        begins = np.flatnonzero(starts)
        ends, first = np.append(begins[1:], len(data))[:len(begins)], np.searchsorted(begins, offsets)
        codes = span_hashes(data, begins, ends)
        order = np.argsort(codes, kind="stable")
        one = np.append(True, codes[order][1:] != codes[order][:-1])[:len(order)]
        distinct = codes[order[one]]
        new = np.fromiter((code not in self.known for code in distinct.tolist()), bool, len(distinct))
        if new.any():
            at = order[one][new]
            spaces = np.concatenate([[0], np.cumsum(~NOT_SPACE[data])])
            is_word = (spaces[ends[at]] - spaces[begins[at]] == 1) & (data[begins[at]] == 0x20) & (ends[at] - begins[at] > 1)
            self.learn(distinct[new], data, begins[at], ends[at], is_word & ~uncut[np.searchsorted(first, at, "right") - 1])
        which = np.empty(len(codes), np.int64)
        which[order] = np.fromiter(map(self.known.__getitem__, distinct.tolist()), np.int64, len(distinct))[np.cumsum(one) - 1]
        self.uses += np.bincount(which, minlength=len(self.uses))
        return which, first


def pack(keys: np.ndarray, links: np.ndarray) -> bytes:
    """A compressed run: steps between ascending keys and the links of each, low bytes first."""
    steps = np.diff(keys, prepend=np.uint64(0))
    planes = [x.view(np.uint8).reshape(len(keys), -1).T.tobytes() for x in (steps, links.astype(np.uint64))]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def unpack(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(run), np.uint8).reshape(2, 8, -1)
    steps, links = (np.ascontiguousarray(p.T).view(np.uint64).ravel() for p in planes)
    return np.cumsum(steps, dtype=np.uint64), links.astype(np.int64)


def _sum_sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sum of their values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(values, first) if len(first) else values


_RECORDS = "spill long, place long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, deal int, run binary"
_SCHEMA = pa.schema([("spill", pa.int64()), ("place", pa.int64()), ("doc_id", pa.int64()), *[(t, pa.int64()) for t in _TOTALS],
                     ("groups_sha256", pa.string()), ("deal", pa.int32()), ("run", pa.binary())])
_aligners: dict[tuple[str, str], Aligner] = {}


def _batch(size: int, columns: dict[str, object]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in _SCHEMA], schema=_SCHEMA)


def _spill(keys: list[np.ndarray], links: list[np.ndarray], spill: int) -> Iterator[pa.RecordBatch]:
    merged, total = _sum_sorted(np.concatenate(keys), np.concatenate(links))
    edges = np.searchsorted(merged, np.arange(1 << DEAL_BITS, dtype=np.uint64) << np.uint64(64 - DEAL_BITS)).tolist() + [len(merged)]
    runs = [(d, pack(merged[x:y], total[x:y])) for d, (x, y) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if x < y]
    if runs:
        yield _batch(len(runs), {"spill": [spill] * len(runs), "deal": [d for d, _ in runs], "run": [r for _, r in runs]})


def _records(file_a: str, file_b: str):
    """One row per document with its own totals, and rows with runs of pair records."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligners.setdefault((file_a, file_b), None) or Aligner(file_a, file_b)
        _aligners[file_a, file_b] = aligner
        spill, docs, held, keys, links = TaskContext.get().partitionId() << 32, 0, 0, [], []
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                texts = part.column("text")
                aligner.forget_rare()
                which, first = aligner.pieces(pc.binary_join_element_wise(pa.scalar(""), texts, " "))
                text = np.repeat(np.arange(len(texts)), np.diff(first))
                filled = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False).to_numpy(zero_copy_only=False)
                whole = filled & (np.bincount(text, aligner.totals[which, 0] == 0, len(texts)) == 0)
                totals = [np.bincount(text, aligner.totals[which, k], len(texts)).astype(np.int64) * whole for k in range(4)]
                digests = [sha256(b";".join([aligner.groups[i] for i in which[x:y].tolist()])).hexdigest() if w and x < y else ""
                           for x, y, w in zip(first[:-1].tolist(), first[1:].tolist(), whole.tolist(), strict=True)]
                yield _batch(len(texts), {"spill": [spill] * len(texts), "place": np.arange(docs, docs + len(texts)), "doc_id": part.column("doc_id"),
                                          **dict(zip(_TOTALS, totals, strict=True)), "groups_sha256": digests})
                use = whole[text]
                met, times = _sum_sorted(text[use].astype(np.uint64) << np.uint64(32) | which[use].astype(np.uint64), np.ones(int(use.sum()), np.int64))
                piece, place = (met & np.uint64(0xFFFFFFFF)).astype(np.int64), (met >> np.uint64(32)) + np.uint64(docs)
                size = aligner.sizes[piece]
                take = spans((np.cumsum(aligner.sizes) - aligner.sizes)[piece], size)
                keys.append(aligner.pairs[take] << np.uint64(DOC_BITS) | np.repeat(place, size))
                links.append(aligner.links[take] * np.repeat(times, size))
                held, docs = held + len(take), docs + len(texts)
                if held >= RECORDS_PER_SPILL or docs + 4096 > 1 << DOC_BITS:
                    yield from _spill(keys, links, spill)
                    spill, docs, held, keys, links = spill + 1, 0, 0, [], []
        if keys:
            yield from _spill(keys, links, spill)
    return run


def merge_counts(runs: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs and their number of documents, over runs of ascending keys, one first-side id at a time."""
    parts, heap = [], []
    for r, keys in enumerate(runs):
        pairs = keys >> np.uint64(DOC_BITS)
        ids = pairs >> np.uint64(ID_BITS)
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[:len(ids)])
        parts.append((pairs, ids[starts].tolist(), [*starts.tolist(), len(ids)]))
        if len(ids):
            heap.append((parts[r][1][0], r, 0))
    heapify(heap)
    while heap:
        current, found = heap[0][0], []
        while heap and heap[0][0] == current:
            _, r, k = heappop(heap)
            pairs, ids, starts = parts[r]
            found.append(pairs[starts[k]:starts[k + 1]])
            if k + 1 < len(ids):
                heappush(heap, (ids[k + 1], r, k + 1))
        pairs = np.concatenate(found)
        yield _sum_sorted(pairs, np.ones(len(pairs), np.int64))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of pairs from so many runs at a time; Spark adds them up."""
    def counts(runs: list[np.ndarray]) -> pa.RecordBatch:
        pairs, found = (np.concatenate(x) for x in zip(*merge_counts(runs), strict=True))
        return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(found)], ["pair", "found"])

    runs: list[np.ndarray] = []
    for batch in batches:
        for run in batch.column("run"):
            runs.append(unpack(run.as_py())[0])
            if len(runs) == RUNS_AT_ONCE:
                yield counts(runs)
                runs = []
    if runs:
        yield counts(runs)


def _contribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's share from every run. A deal's counts come first, then its runs."""
    pairs, found, best, parts, streamed = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool), [], True
    for batch in batches:
        runs = batch.column("run").is_valid().to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(runs[1:] != runs[:-1]) + 1).tolist(), len(runs)] if len(runs) else []
        for x, y in zip(edges[:-1], edges[1:], strict=False):
            if not runs[x]:
                parts = [*([] if streamed else parts), batch.slice(x, y - x)]
                streamed = False
                continue
            if not streamed:
                pairs, found = (np.concatenate([p.column(c).to_numpy() for p in parts]) for c in ("pair", "found"))
                pairs, streamed, parts = pairs.astype(np.uint64), True, []
                heads = np.flatnonzero(np.append(True, np.diff(pairs >> np.uint64(ID_BITS)) != 0))
                best = found == np.repeat(np.maximum.reduceat(found, heads), np.diff(np.append(heads, len(pairs))))
            for spill, run in zip(batch.column("spill")[x:y].to_pylist(), batch.column("run")[x:y], strict=True):
                keys, links = unpack(run.as_py())
                at, place = np.searchsorted(pairs, keys >> np.uint64(DOC_BITS)), (keys & np.uint64((1 << DOC_BITS) - 1)).astype(np.int64)
                sums = np.zeros((2, int(place.max()) + 1), np.int64)
                np.add.at(sums[0], place, links * best[at])
                np.add.at(sums[1], place, links * found[at])
                held = np.flatnonzero(sums[1])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(held), spill)), pa.array(held), pa.array(sums[0][held]), pa.array(sums[1][held])],
                                                 ["spill", "place", "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, file_a: str, file_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How a byte-level tokenizer (A) and a SentencePiece one (B) with byte fallback cover each text.

    Texts are encoded with a space before them, without special tokens; the names of such
    tokens inside texts are plain text. Returns one row per input row: ``doc_id``, ``n_a`` and
    ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is in as many
    documents as any pair of its A id), ``count_sum`` (documents of each link's pair, summed
    over the links) and ``groups_sha256``, a digest of the ids by group: ``1,2|3;4|5,6``.

    Null and empty texts, and those whose bytes a tokenizer changes, have zeros and an empty
    digest. Each row counts as a document, whether its id is null, repeated or not. Other
    columns are ignored, whatever their names. Both files must exist on all executors.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    records = materialise(texts.mapInArrow(_records(file_a, file_b), _RECORDS), "alignment-records")
    runs = records.where("run is not null").select("deal", "spill", "run")
    shares = max(1, min(64, runs.select("spill").distinct().count() // RUNS_AT_ONCE))
    share = F.pmod(F.xxhash64("spill"), F.lit(shares)).cast("int")
    runs = runs.withColumn("share", share)
    width = shares << DEAL_BITS
    counted = materialise(runs.repartition(width, "deal", "share").select("run").mapInArrow(_count, "pair long, found long")
                          .groupBy("pair").agg(F.sum("found").alias("found")), "pair-counts")
    deal = F.shiftright("pair", 2 * ID_BITS - DEAL_BITS).cast("int")
    tables = counted.select(deal.alias("deal"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "pair", "found")
    mixed = runs.unionByName(tables, allowMissingColumns=True).repartition(width, "deal", "share") \
        .sortWithinPartitions("deal", "share", F.col("spill").asc_nulls_first(), "pair")
    sums = mixed.select("spill", "run", "pair", "found").mapInArrow(_contribute, "spill long, place long, n_best long, count_sum long") \
        .groupBy("spill", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("long")
    result = materialise(records.where("run is null").join(sums, ["spill", "place"], "left").select(
        "doc_id", *_TOTALS, F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"), "aligned")
    discard(records, counted)
    return result
