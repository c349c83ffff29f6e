"""Find personal data, and the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
Other words can reveal them too: a name that stands beside the same address
wherever it appears identifies its owner.  The corpus tells how strongly: of the
documents with a term, the share in which it stands near one particular entity is
the chance to guess the entity from the term.  Terms above a threshold are
replaced by a general word, those that are all but certain are removed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from encore.llm.common import settled

KINDS = ["email", "ip", "card", "phone", "term"]
#: Words of ``LONG_WORD`` letters on either side of an entity that count as near it, with the shorter ones among them.
NEAR, LONG_WORD = 5, 4
MIN_CONTEXTS = 3
GENERALISE_ABOVE, REMOVE_ABOVE = 0.5, 0.9
_TERMS_AT_ONCE = 500_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TERM = re.compile(r"[^\W\d_]+")
_LETTER = re.compile(r"[^\W\d_]")
_TERM_START = re.compile(r"(?<![^\W\d_])[^\W\d_]+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Addresses by their @, so that long runs of other text are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at), at
        while domain and start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def entities(text: str) -> list[Span]:
    """(kind, start, end) of each entity, by kind and place; the end is exclusive."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        digits = lambda m: re.sub(r"[^0-9]", "", m[0])
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m[0].split(".")))]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and _luhn(d)]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def _whole_terms(text: str, start: int, end: int) -> list[str]:
    """The terms between two places, without those that either place cuts."""
    return [m[0].lower() for m in _TERM_START.finditer(text, start, end) if not _LETTER.match(text, m.end())]


def _nearest(terms: list[str]) -> list[str]:
    """Of terms, the nearest first, those up to the last long one that counts as near."""
    long = [k for k, term in enumerate(terms) if len(term) >= LONG_WORD]
    return terms[:long[NEAR - 1] + 1] if len(long) >= NEAR else terms


def without_entities(text: str, spans: list[Span]) -> str:
    """The text with a digit for every character inside an entity, so that no part of one is taken for a term."""
    parts, done = [], 0
    for start, end in sorted((a, b) for _, a, b in spans):
        parts += [text[done:start], "0" * (end - max(start, done))]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if spans else text


def _near(text: str, spans: list[Span]) -> dict[tuple[int, str], int]:
    """The terms near each entity, each (entity, term) once, with a hash of the words around it where they first meet."""
    found: dict[tuple[int, str], int] = {}
    around = without_entities(text, spans)
    for _, start, end in spans:
        low, high = max(start - 20 * NEAR, 0), end + 20 * NEAR
        before, after = _nearest(_whole_terms(around, low, start)[::-1]), _nearest(_whole_terms(around, end, high))
        entity = xxhash.xxh64_intdigest(text[start:end].encode("utf-8", "replace")) >> 1
        context = xxhash.xxh64_intdigest(" ".join(before + after).encode("utf-8", "replace")) >> 1
        for term in {*before, *after}:
            found.setdefault((entity, term), context)
    return found


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(entity, context, term) for text in batch.column(0).to_pylist() if text
                for (entity, term), context in _near(text, entities(text)).items()]
        yield pa.RecordBatch.from_pydict({
            "entity": pa.array([r[0] for r in rows], pa.int64()), "context": pa.array([r[1] for r in rows], pa.int64()),
            "term": pa.array([r[2] for r in rows], pa.string())})


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    rows = lambda: pa.RecordBatch.from_pydict({"term": pa.array(counts.keys(), pa.string()), "docs": pa.array(counts.values(), pa.int64())})
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update({term.lower() for term in _TERM.findall(without_entities(text or "", entities(text or "")))})
            if len(counts) > _TERMS_AT_ONCE:
                yield rows()
                counts.clear()
    yield rows()


def revealing_terms(docs: DataFrame, text: str = "text", min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """(term, disclosure): the largest share of a term's documents in which it stands near one same entity.

    A document counts once for each entity and term, however often they meet in
    it.  Near are ``NEAR`` long words on either side, at most 20 characters a
    word.  Text inside entities holds no terms.  Only terms seen near the entity
    in ``min_contexts`` different contexts count, so copies of one passage are a
    single witness.
    """
    texts = docs.select(text)
    pairs = texts.mapInArrow(_pairs, "entity long, context long, term string")
    joint = (pairs.groupBy("entity", "term").agg(F.count_distinct("context").alias("contexts"), F.count(F.lit(1)).alias("near"))
             .where(F.col("contexts") >= min_contexts).groupBy("term").agg(F.max("near").alias("near")))
    joint = settled(joint)
    if joint.isEmpty():
        return joint.select("term", F.lit(0.0).alias("disclosure"))
    totals = texts.mapInArrow(_term_counts, "term string, docs long").join(joint, "term").groupBy("term", "near").agg(F.sum("docs").alias("docs"))
    return totals.select("term", (F.col("near") / F.col("docs")).alias("disclosure")).where(F.col("disclosure") > GENERALISE_ABOVE)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: kind, start, end (code points, exclusive) and whether to remove or generalise.

    Spans are ordered by kind (as in ``KINDS``) and place.  Spans of different
    kinds may overlap.  NULL and empty texts have none.  An input column named
    ``spans`` is replaced.
    """
    terms = settled(revealing_terms(docs, text))
    blocks = -(-terms.count() // _TERMS_AT_ONCE) or 1
    found = docs
    for block in range(blocks):  # each holds a bounded number of terms
        part = terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast({r.term: r.disclosure > REMOVE_ABOVE for r in part})
        found = found.withColumn(f"__spans{block}", _spans(shared, with_entities=block == 0)(text))
    parts = [f"__spans{block}" for block in range(blocks)]
    spans = F.flatten(F.array(*parts))
    if blocks > 1:  # each block's terms are in order, but not those of all
        spans = F.concat(F.filter(spans, lambda s: s["kind"] != "term"), F.array_sort(F.filter(spans, lambda s: s["kind"] == "term")))
    return found.withColumn("spans", spans).drop(*parts)


def _spans(shared, with_entities: bool):
    @F.arrow_udf("array<struct<kind: string, start: int, end: int, remove: boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        terms, out = shared.value, []
        for text in texts.to_pylist():
            found = entities(text or "")
            rows = [{"kind": k, "start": a, "end": b, "remove": True} for k, a, b in found] if with_entities else []
            if terms and text:
                rows += [{"kind": "term", "start": m.start(), "end": m.end(), "remove": terms[word]}
                         for m in _TERM.finditer(without_entities(text, found)) if (word := m[0].lower()) in terms]
            out.append(rows)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("remove", pa.bool_())])
        return pa.array(out, pa.list_(kind))

    return spans


def sanitise(text: str, spans: list[dict]) -> str:
    """The text without the spans to remove, and with ``[someone]`` for the others outside of these."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
        parts.append(text[done:span["start"]])
        if not span["remove"] and span["start"] >= done:
            parts.append("[someone]")
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


@F.arrow_udf(StringType())
def _sanitised(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([None if text is None else sanitise(text, found.as_py() or []) for text, found in zip(texts.to_pylist(), spans, strict=True)], pa.string())


def sanitised(text: Column, spans: Column) -> Column:
    """Each text without its entities and certain terms, with ``[someone]`` for terms that only hint at one; NULL stays NULL."""
    return _sanitised(text, spans)
