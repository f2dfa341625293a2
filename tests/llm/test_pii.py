"""Personal-data spans against the plain patterns.  All names and numbers are made up."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemetra.llm.pii import find_pii, luhn, mask_pii, masked, mod97, span_digest, spans_of

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def plain(text):
    found = [("email", m.start(), m.end()) for m in EMAIL.finditer(text)]
    found += [("ip", m.start(), m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    return sorted(found, key=lambda s: (s[1], s[0] != "email"))


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab1.2@_-%5 é", max_size=40))
def test_linear_search_equals_plain_patterns(text):
    assert [s[:3] for s in spans_of(text) if s[0] in ("email", "ip")] == plain(text)


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")


def test_kinds_and_context():
    text = "é card 4111 1111 1111 1111, call +44 20 7946 0958; IBAN GB82 WEST 1234 5698 7654 32 or 123-45-6789"
    assert [s[0] for s in spans_of(text)] == ["card", "phone", "iban"]
    assert [s[0] for s in spans_of("social security 123-45-6789")] == ["ssn"]
    assert masked("mail a@b.example now 10.0.0.300") == "mail <EMAIL> now 10.0.0.300"
    assert spans_of("1.2.3.4.5.6.7.8")[0][1:3] == (0, 7) and len(spans_of("1.2.3.4.5.6.7.8")) == 2


def test_account_numbers_before_other_capitals():
    """The numbers are published examples of their countries' formats, not real accounts."""
    numbers = ["BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "BE68539007547034", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]
    for number in numbers:
        for after in ["", " for", " BIC ABCD", " 12", " KREDBEBB", " EUR 1000 2000 3000", ", AB"]:
            text = f"IBAN {number}{after}"
            assert [text[s:e] for k, s, e, _ in spans_of(text) if k == "iban"] == [number]
    both = " ".join(numbers)
    assert [both[s:e] for k, s, e, _ in spans_of(both) if k == "iban"] == numbers
    assert [s for s in spans_of("IBAN BE68539007547034A BE69 5390 0754 7034") if s[0] == "iban"] == []


def test_long_text_is_linear():
    assert spans_of("a." * 300_000 + "@" + "b" * 300_000 + " " + "1" * 300_000) == []


def test_columns(spark):
    rows = [(1, "x@y.example 1.2.3.4", "k"), (1, None, None), (None, "", "k")]
    df = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    got = df.select("doc_id", "kind", span_digest(find_pii(F.col("text"))).alias("d"), mask_pii(F.col("text")).alias("m"))
    assert [r.d for r in got.collect()] == ["email:0:11,ip:12:19", "", ""]
    assert [r.m for r in got.collect()] == ["<EMAIL> <IP>", None, ""]
    assert hashlib.sha256(b"").hexdigest() == df.select(F.sha2(F.lit(""), 256)).first()[0]
