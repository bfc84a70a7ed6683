"""Personal data; all names, numbers and addresses here are made up for the tests."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillcast.llm.personal_data import (
    KINDS,
    find_spans,
    fit_spans,
    certain_spans,
    personal_data_report,
    redact,
)

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "a@b.c@d.e", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "001.02.0.0255 1.2.3.4",
    "4111 1111 1111 1111 4111-1111-1111-1111", "é😀 4111111111111111é x@y.zé", "+1 (523) 555-6688 +12",
    "++1 2345678901", "+1-", "x@y", "+44 20 7946 0958...", "a" * 100_000, "1." * 30_000,
    "x@" + "a." * 30_000, "1 " * 10_000, "+1 " * 10_000, "1" * 50_000,
    "12, 3.4 56-7  " * 30_000, "1 4111111111111111", "1  4111111111111111", "1-4-4111111111111111",
]


def expected(text):
    text, spans = text or "", []
    for kind in KINDS:
        own = []
        for match in re.finditer(PLAIN[kind], text):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == "ip" and any(int(part) > 255 for part in match[0].split(".")):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and sum(
                    sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0):
                continue
            own.append(f"{kind}:{match.start()}:{match.end()}")
        spans.append(own)
    digest = hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest()
    return (*map(len, spans), digest)


def report(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {row.doc_id: row for row in personal_data_report(docs).collect()}


def test_certain_spans_equal_those_of_plain_patterns(spark):
    found = report(spark, TEXTS)
    for i, text in enumerate(TEXTS):
        assert tuple(found[i])[1:6] == expected(text), text and text[:50]


@settings(max_examples=2, deadline=None)
@given(st.lists(st.text("a1.@+-_ (2é", max_size=40), min_size=300, max_size=300))
def test_certain_spans_of_any_text(spark, texts):
    found = report(spark, texts)
    assert [tuple(found[i])[1:6] for i in range(len(texts))] == [expected(text) for text in texts]


@pytest.fixture(scope="module")
def training(spark):
    """Invented contact lines, and numbers that are no personal data."""
    rows = []
    for i in range(1500):
        rows.append(f"write to user{i}@mail{i % 9}.example.com or call +1 ({200 + i % 700}) 555-{i:04d}")
        rows.append(f"part number {7_000_000_000_000_003 + 977 * i} of order")
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def test_looser_spellings_are_added(spark, training):
    model = fit_spans(certain_spans(training))
    texts = ["ask joe (at) mail.example (dot) com or (523) 555-6688 now", "order 7000000000000004",
             "on 2024-10-06 12 and 3.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: [span.found for span in row.added] for row in find_spans(docs, model).collect()}
    assert found == {0: ["joe (at) mail.example (dot) com", "(523) 555-6688"], 1: [], 2: []}


def test_loose_spellings_in_the_corpus_do_not_count_against_themselves(spark, training):
    """As many invented loose spellings as strict ones."""
    loose = [f"write to guest{i} (at) post{i % 9} (dot) com or call ({200 + i % 700}) 555-{i:04d}, "
             f"seen 2024-10-{10 + i % 20} 12" for i in range(1500)]
    rows = [*enumerate(loose, 10_000), *((row.doc_id, row.text) for row in training.collect())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_spans(docs).where("doc_id >= 10000").select("text", "added.found").collect()
    for text, added in found:
        address, number = text.removeprefix("write to ").split(", seen ")[0].split(" or call ")
        assert added == [address, number]


def with_check_digit(digits):
    """The number with the last digit that the Luhn checksum asks for."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(digits[::-1]))
    return digits + str(-total % 10)


def test_numbers_in_a_row_are_told_apart(spark, training):
    """Invented cards and phones with dates, years and other numbers beside them."""
    rows, wanted = [], []
    for i in range(400):
        card = with_check_digit(f"4{i * 7919 % 10 ** 7:07d}{i * 104729 % 10 ** 7:07d}")
        spaced = " ".join(card[j:j + 4] for j in range(0, 16, 4))
        first, second = f"415 555 {i:04d}", f"212 555 {9999 - i}"
        for text, own in [
            (f"card {card} 2027", [card]), (f"pay {spaced} 12/27 now", [spaced]),
            (f"call {first} {second} now", [first, second]),
            (f"seen 2024-10-06 2025 {i} 2024-11-{10 + i % 20}", []),
        ]:
            rows.append(text)
            wanted.append(own)
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    model = fit_spans(certain_spans(training.union(docs)))
    spans = find_spans(docs, model).select(
        "doc_id", "card", "phone", "added").collect()
    hit = total = extra = 0
    for row in spans:
        text, own = rows[row.doc_id], wanted[row.doc_id]
        covered = {i for span in [*row.card, *row.phone, *row.added] for i in range(span.start, span.end)}
        places = [set(range(text.index(item), text.index(item) + len(item))) for item in own]
        hit += sum(place <= covered for place in places)
        total += len(places)
        extra += bool(covered) and not own
    assert hit >= 0.98 * total
    assert extra <= 8


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, "é a@b.c, 10.0.0.1!", "x"), (2, None, "y"), (3, "", "z"), (4, "clean", None),
            (5, "+4111111111111111", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, email string")
    found = {row.doc_id: (row.text, row.email) for row in redact(docs).collect()}
    assert found == {1: ("é [EMAIL], [IP]!", "x"), 2: (None, "y"), 3: ("", "z"), 4: ("clean", None),
                     5: ("+[CARD]", "w")}
    assert redact(docs).columns == docs.columns
    assert redact(docs.limit(0)).count() == 0
