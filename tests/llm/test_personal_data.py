"""Personal data in texts. All names, addresses and numbers are made up for the tests."""

import random
import re

import pytest

from transit_lake.llm import personal_data
from transit_lake.llm.personal_data import CARD, EMAIL, IP, PHONE

FORMS = [
    (EMAIL, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    (IP, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    (CARD, r"[0-9]([\x20-]?[0-9])+"),
    (PHONE, r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def _luhn(digits):
    return sum(sum(divmod(int(d) * 2, 10)) if at % 2 else int(d) for at, d in enumerate(digits[::-1])) % 10 == 0


def _plain(text):
    """The known forms, each by one search over the text."""
    found = []
    for kind, form in FORMS:
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m.group())
            if {
                EMAIL: True,
                IP: kind == IP and all(int(part) <= 255 for part in m.group().split(".")),
                CARD: 14 <= len(digits) <= 19 and _luhn(digits),
                PHONE: 10 <= len(digits) <= 15,
            }[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_known_forms_equal_plain_searches():
    draw, total = random.Random(1), 0
    pieces = ["@", ".", "a", "b.c", "x@y.de", "+", "-", " ", "4111 1111 1111 1111", "4111-1111-1111-1112", "1.2.3.4", "256", "+1 (743) 555-3824", "0", "9", "12", "(", ")", "%", "é", "\n", "00"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 14)))
        assert personal_data.known_spans(text) == _plain(text), text
        total += len(_plain(text))
    assert total > 10_000


@pytest.mark.parametrize("text", ["a" * 300_000, "1 " * 150_000 + "x", "1." * 150_000, "a@" * 100_000, "+1" + "(" * 200_000, "9" * 300_000])
def test_long_runs_take_no_long_time(text):
    known = personal_data.known_spans(text)
    assert len(known) == (37_500 if text.startswith("1.1") else 0)
    assert len(list(personal_data.possible_spans(text, known))) in (0, 1, 50_000)


def test_contexts_of_known_identifiers_find_others(spark):
    draw = random.Random(2)
    def number():
        return f"{draw.randint(200, 999)} 555-{draw.randint(1000, 9999)}"

    def name():
        return "".join(draw.choices("abcdefgh", k=8))

    texts = [f"Please call me on +1 {number()} tomorrow {name()}" for _ in range(12)] + [f"You can write to {name()}@example.org today" for _ in range(12)]
    texts += [f"{name()} call me on 743 555-{i} tomorrow" for i in range(1000, 1004)] + ["Just write to kim (at) example (dot) org today", "Order 743 555-2000 shipped with part 1234567 inside"]
    texts += ["Elsewhere 743 555-1000 stands alone", None, "", "no data"]
    table = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], "doc_id long, text string, identity string, row string, kind int")
    rows = {r.doc_id: r for r in personal_data.personal_data(table.repartition(3)).collect()}
    assert len(rows) == len(texts)
    shown = {i: [(s.kind, texts[i][s.start : s.end]) for s in rows[i].spans] for i in rows}
    assert all(shown[i] == [(PHONE, f"743 555-{i + 976}")] for i in range(24, 28))
    assert shown[28] == [(EMAIL, "kim (at) example (dot) org")] and shown[29] == []
    assert shown[30] == [(PHONE, "743 555-1000")] and not rows[30].known
    assert all(rows[i].spans == rows[i].known and len(rows[i].known) == 1 for i in range(24))
    assert shown[31] == shown[32] == shown[33] == []


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "a@b.de"), (1, "a@b.de"), (None, "1.2.3.4")], "doc_id long, text string")
    got = personal_data.personal_data(table).select("doc_id", personal_data.as_text("spans").alias("spans")).collect()
    assert sorted(map(tuple, got), key=str) == [(1, "email:0:6"), (1, "email:0:6"), (None, "ip:0:7")]
    assert personal_data.personal_data(table.limit(0)).count() == 0
