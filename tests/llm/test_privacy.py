from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from encore.llm import privacy


def by_pattern(text: str) -> list[tuple[str, int, int]]:
    """The kinds' plain patterns, each match kept or dropped as a whole."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])

    def luhn(d: str) -> bool:
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return [(k, *m.span()) for k, (pattern, good) in kinds.items() for m in re.finditer(pattern, text) if good(m)]


@settings(max_examples=2000, deadline=None)
@given(st.text(alphabet="a1259.@+- ()_é", max_size=40))
def test_entities_equal_the_patterns(text):
    assert privacy.entities(text) == by_pattern(text)


def test_documents(spark, sf001, odd_docs):
    for docs in (odd_docs, spark.read.parquet(f"{sf001}/documents.parquet")):
        for r in privacy.find_personal_data(docs).collect():
            assert [(s.kind, s.start, s.end) for s in r.spans if s.kind != "term"] == by_pattern(r.text or "")
    assert privacy.find_personal_data(odd_docs.limit(0)).count() == 0


def test_terms_that_reveal_an_address(spark):
    # Made-up people and addresses.
    rows = [(i, f"word{'abcdefgh'[i]} today Quentin Abelard wrote from qa@mail.example to everybody{'abcdefgh'[i]} again") for i in range(6)]
    rows += [(10 + i, f"someone wrote a letter number {i} today") for i in range(30)] + [(50, "Then Abelard left."), (51, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    terms = {r.term: r.disclosure for r in privacy.revealing_terms(docs).collect()}
    assert {"quentin", "abelard"} <= set(terms) and not {"today", "wrote"} & set(terms)
    found = privacy.find_personal_data(docs)
    clean = {r.doc_id: r.clean for r in found.withColumn("clean", privacy.sanitised(found["text"], found["spans"])).collect()}
    assert clean[50] == "Then [someone] left." and clean[51] is None
    assert "qa@" not in clean[0] and "Quentin" not in clean[0] and clean[10] == rows[6][1]


def test_short_names_reveal_an_address(spark):
    # Made-up people and addresses.
    rows = [(i, f"word{'abcdef'[i]} and Ann Lee wrote to al@mail.example about{'abcdef'[i]} it") for i in range(6)]
    rows += [(10 + i, f"she and he wrote to me about it, {i} times") for i in range(30)] + [(50, "Then Ann left.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    terms = {r.term for r in privacy.revealing_terms(docs).collect()}
    assert {"ann", "lee"} <= terms and not {"and", "to", "it", "wrote"} & terms
    found = privacy.find_personal_data(docs).where("doc_id = 50")
    assert found.select(privacy.sanitised(found["text"], found["spans"])).first()[0] == "Then [someone] left."


def test_spans_are_in_order_however_many_terms_there_are(spark, monkeypatch):
    # Made-up people and addresses.
    rows = [(i, f"{'abcdef'[i]} Ann Lee Quentin Abelard Kim at al@mail.example {'uvwxyz'[i]}") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = lambda: {r.doc_id: r.spans for r in privacy.find_personal_data(docs).collect()}
    expected = spans()
    monkeypatch.setattr(privacy, "_TERMS_AT_ONCE", 2)
    assert spans() == expected and len(expected[0]) > 5


def test_disclosure_is_a_share_of_documents(spark):
    """A plain count by document; addresses hold no terms, and naming one often in a document counts once.  All are made up."""
    signs = "abcdefghij"
    rows = [" ".join(f"{s} contact al@mail.example {s}{s}" for s in signs)] + [f"contact {s} office" for s in signs[1:]]
    rows += [f"{s}{s}{s} Kim wrote bo@mail.example {s}{s}" for s in signs[:6]] + ["Kim wrote mail", "they wrote an example"] * 2 + [None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    assert {r.term: round(r.disclosure, 3) for r in privacy.revealing_terms(docs).collect()} == {"kim": 0.75, "wrote": 0.6}
