"""Personal data replaced by keyed surrogates of the same type and format.

Found are e-mail addresses, phone and card numbers, IP addresses, access tokens of 32 or
more hexadecimal digits, and names after a title, with all other mentions of these names in
the same document. Equal entities get equal surrogates in every document, different ones
different surrogates.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_insights.llm.storage import materialise

_UPPER = "A-ZÀ-ÖØ-Þ" + "".join(chr(c) for c in range(0x100, 0x530) if chr(c).isupper())
_TITLES = {"man": r"(?:Mr|Herrn?|Monsieur|Señor)\.?|г-н", "woman": r"(?:Mrs|Ms|Miss|Frau|Madame|Señora)\.?|г-жа"}
#: A capitalised part of a name: Smith, O'Brien, Jong-un; Anna-Maria has two.
_PART = rf"(?!(?:{'|'.join(_TITLES.values())}|Dr|Prof)(?!\w))[{_UPPER}][^\W\d_]*(?:['’](?:[{_UPPER}]|[^\W\d_]{{3}})[^\W\d_]*|-(?![{_UPPER}])[^\W\d_]+)*"
_PARTICLES = r"(?:(?:von|van|de|der|den|del|della|di|da|dos|du|la|zu|ten|ter|bin|al) |d['’])*"
_NAME = rf" (?:(?:Dr|Prof)\.? )*{_PARTICLES}{_PART}(?:(?:(?<=[ .-][{_UPPER}])\. ?| |-){_PARTICLES}{_PART})*"

#: What may stand between two digits of a phone number, and between two of its groups.
_GAP, _SPACE = r"[ \xa0\u202f.\-/()]{0,3}", r"[ \xa0\u202f.\-/]"
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
_TRUNK = rf"(?:{_GAP}0\)?)?"
#: Numbers with a country code have 8 to 15 digits, in some countries always equally many.
_PHONES = [
    rf"(?:\+|00(?=\d{{1,3}}[ .(/-]))(?=(?:{_GAP}\d){{8}})(?:(?:1|(?:7|44|91){_TRUNK})(?:{_GAP}\d){{10}}|(?:31|33|34|41|61){_TRUNK}(?:{_GAP}\d){{9}}"
    rf"|{_COUNTRY}(?:{_GAP}\d){{5,12}}(?!\.\d))",
    rf"(?:1[ .-])?\(?\d{{3}}\)?[ .-]\d{{3}}[ .-]\d{{4}}",
    rf"0[1-9](?:{_SPACE}\d\d){{4}}",
    rf"(?<!ISBN )(?<!ISBN: )(?!\d\d{_SPACE}\d\d{_SPACE}(?:19|20)\d\d(?!\d))\(?0[1-9](?:{_GAP}\d){{7,10}}(?<=\d\d)",
    rf"\(\d{{2,4}}\){_SPACE}?\d{{3,5}}{_SPACE}\d{{4}}",
    rf"(?:8{_SPACE}?)?(?:\(?\d{{3}}\)?{_SPACE}?\d{{3}}|\(\d{{4}}\){_SPACE}?\d\d)-\d\d-\d\d",
    rf"[6-9]\d\d(?:{_SPACE}\d\d){{3}}|9\d{_SPACE}\d{{3}}(?:{_SPACE}\d\d){{2}}|[6-9]\d\d(?:[ -]\d{{3}}){{2}}(?<!000)",
    r"1[3-9]\d[ -]\d{4}[ -]\d{4}",
]
#: How a phone number begins that is written with a country code, or for calls within the country.
_PREFIX = re.compile(rf"(?:\+|00)(?:1|{_COUNTRY}{_TRUNK})|\(?0|[18](?=[ .(/-])")

#: Earlier patterns win where two overlap.
PATTERNS = {
    "email": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "token": r"\b(?=[0-9a-f]*[a-f])(?=[0-9a-f]*\d)[0-9a-f]{32,}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\d+-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "phone": rf"(?<![\w+])(?<!\d[.,])(?:{'|'.join(_PHONES)})(?!\d)",
    **{kind: rf"\b(?:{title}){_NAME}" for kind, title in _TITLES.items()},
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_CAPITALISED = re.compile(rf"(?<!\w){_PART}")
#: What a text must hold for any pattern to match; most texts don't and are skipped quickly.
_HINT = r"@|[0-9a-f]{32}|[0-9][^A-Za-z]{4,6}[0-9]|Mr|Ms|Miss|Herr|Frau|M(onsieur|adame) |Señora? |г-(н|жа) "


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Where personal data begins and ends, in order, and its kind; titles and dialling prefixes are left out.

    A name without a title counts as the person last mentioned with one, or else the first.
    """
    found, named = [], {}
    for m in _ANY.finditer(text):
        kind, (start, end) = m.lastgroup, m.span()
        if kind in _TITLES:
            for part in _CAPITALISED.finditer(text, text.index(" ", start), end):
                found.append((*part.span(), kind))
                named.setdefault(part[0].lower(), []).append((part.start(), kind))
        else:
            prefix = _PREFIX.match(m[0]) if kind == "phone" else None
            found.append((start + (prefix.end() if prefix else 0), end, kind))
    if named:
        starts = [f[0] for f in found]
        for part in _CAPITALISED.finditer(text):
            i = bisect_right(starts, part.start())
            inside = i and found[i - 1][1] > part.start() or i < len(starts) and starts[i] < part.end()
            if len(part[0]) > 1 and not inside and (known := named.get(part[0].lower())):
                found.append((*part.span(), known[max(bisect_right(known, (part.start(), "")) - 1, 0)][1]))
    return sorted(found)


def entity(kind: str, value: str) -> str:
    """The same for all ways to write an entity: digits only, or lower case."""
    return f"{kind}:{re.sub(r'\D', '', value) if kind in ('card', 'phone') else value.lower()}"


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(name: str, key: bytes, attempt: int = 0) -> str:
    """A stand-in for an ``entity``: letters for letters of its script, digits for digits."""
    kind, value = name.split(":", 1)
    if kind in ("man", "woman", "email"):  # short ones run out, so later attempts get longer
        value = value[:1] * (attempt // 2) + value
    seed = b"".join(hashlib.blake2b(f"{name}|{attempt}|{i}".encode(), key=key).digest() for i in range(len(value) // 64 + 1))
    if kind == "ip":
        return ".".join(str(1 + b % 254) for b in seed[:4])
    slavic = "а" <= value[:1] <= "я"
    ending = {"man": "ов", "woman": "ова"}.get(kind, "") if slavic else ""
    free = len(value) if kind != "email" else value.rindex(".")
    out = []
    for i, c in enumerate(value):
        if i >= free or not c.isalnum():
            out.append(c)
        elif c.isdigit():
            out.append(str(seed[i] % 10))
        elif kind == "token":
            out.append("abcdef"[seed[i] % 6])
        else:
            vowels, others = ("аеиоу", "бвгдклмнрст") if slavic else ("aeiou", "bcdfghklmnprst")
            letters = vowels if i % 2 else others
            out.append(letters[seed[i] % len(letters)])
    text = "".join(out)
    if kind == "card" and _luhn(value) == 0:
        text = next(text[:-1] + d for d in "0123456789" if _luhn(text[:-1] + d) == 0)
    return text[:max(2, len(text) - len(ending))] + ending if ending else text


def _dress(kind: str, value: str, stand_in: str) -> str:
    """Write a surrogate the way the entity was written: its punctuation and capitals."""
    if kind in ("card", "phone"):
        digits = iter(stand_in)
        return re.sub(r"\d", lambda _: next(digits), value)
    if kind not in _TITLES:
        return stand_in
    if len(value) > 1 and value.isupper():
        return stand_in.upper()
    return "".join(c.upper() if was.isupper() else c for c, was in zip(stand_in, value.ljust(len(stand_in)), strict=False))


def _replace(text: str, stand_ins: dict[str, str]) -> tuple[str, int]:
    out, at, found = [], 0, find_entities(text)
    for start, end, kind in found:
        value = text[start:end]
        out += text[at:start], _dress(kind, value, stand_ins[entity(kind, value)])
        at = end
    return "".join([*out, text[at:]]), len(found)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pc.fill_null(pc.match_substring_regex(batch.column("text"), _HINT), False))
        names = [sorted({entity(kind, t[start:end]) for start, end, kind in find_entities(t)}) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(names, pa.list_(pa.string()))], ["key", "names"])


def assign_surrogates(names: DataFrame, key: bytes) -> DataFrame:
    """``(name, stand_in)`` for distinct entity ``name``s, no two alike and none a real entity.

    Entities whose surrogate is taken try again until none is left.
    """
    def attempt(turn: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                made = [surrogate(n, key, turn) for n in batch.column("name").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(made, pa.string())], ["name", "stand_in"])
        return run

    def full_name(stand_in: str) -> F.Column:
        return F.concat(F.substring_index("name", ":", 1), F.lit(":"), stand_in)

    done, left, turn = None, names, 0
    while True:
        tried = materialise(left.mapInArrow(attempt(turn), "name string, stand_in string").withColumn("taken", full_name("stand_in")), "tried")
        first = tried.groupBy("taken").agg(F.min("name").alias("name"))
        good = tried.join(first, ["taken", "name"]).join(names.select(F.col("name").alias("taken")), "taken", "left_anti")
        if done is not None:
            good = good.join(done.select("taken"), "taken", "left_anti")
        good = materialise(good.select("name", "stand_in", "taken"), "surrogates")
        done = good if done is None else done.unionByName(good)
        left, turn = materialise(tried.join(good, "name", "left_anti").select("name"), "left"), turn + 1
        if left.isEmpty():
            return done.select("name", "stand_in")


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, any others) with surrogates in ``text`` and their number in ``n_replaced``.

    ``key`` (up to 64 secret bytes) decides the surrogates: the same key gives the same
    ones in later runs over the same entities. Texts without personal data, null and empty
    ones stay as they are, and so do all other columns; repeated rows change alike. An
    existing ``n_replaced`` is replaced.
    """
    docs = docs.drop("n_replaced")
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    found = materialise(keyed.select(F.col("_key").alias("key"), "text").mapInArrow(_find, "key long, names array<string>")
                        .where(F.size("names") > 0).distinct(), "entities")
    mentions = found.select("key", F.explode("names").alias("name"))
    chosen = materialise(assign_surrogates(materialise(mentions.select("name").distinct(), "names"), key), "chosen")
    per_text = mentions.join(chosen, "name").groupBy("key").agg(F.map_from_entries(F.collect_set(F.struct("name", "stand_in"))).alias("stand_ins"))

    columns = docs.columns

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, pairs in zip(batch.column("text").to_pylist(), batch.column("stand_ins").to_pylist(), strict=True):
                text, n = _replace(text, dict(pairs))
                texts.append(text)
                counts.append(n)
            changed = {"text": pa.array(texts, pa.string()), "n_replaced": pa.array(counts, pa.int64())}
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in columns} | changed)

    hinted = F.coalesce(F.regexp_like("text", F.lit(_HINT)), F.lit(False))
    schema = docs.withColumn("n_replaced", F.lit(0).cast("long")).schema
    with_hint = keyed.where(hinted).join(per_text.withColumnRenamed("key", "_key"), "_key", "left")
    changed = with_hint.where("stand_ins is not null").drop("_key").mapInArrow(replace, schema)
    same = with_hint.where("stand_ins is null").select(*docs.columns).unionByName(keyed.where(~hinted).select(*docs.columns))
    return changed.unionByName(same.withColumn("n_replaced", F.lit(0).cast("long")))
