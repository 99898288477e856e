"""Find personal data by expanding from short anchors.

One Aho-Corasick automaton finds the anchors of all kinds in a single pass: at-signs, plus
signs and digits, the schemes of addresses, and words that announce an identifier.  From
each anchor a small parser expands to both sides as far as its kind allows and then
validates what it found: the parts of an IP address, the check digit of a card, the number
of digits of a phone number.  A text is never searched with a pattern as a whole, and
no parser reads a place twice, so the time grows with the length of the text alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoflux.llm.hashing import slices
from geoflux.llm.storage import documents
from geoflux.session import ship_package

# The kinds of spans in their order; the first four follow fixed patterns.
KINDS = ("email", "ip", "card", "phone", "address", "account")
PATTERNED = KINDS[:4]

# Schemes whose addresses name a person, and words before an identifier; both also with capitals.
PERSONAL_SCHEMES = ("mailto:", "tel:", "sip:", "xmpp:")
CUES = ("account", "iban", "passport", "ssn", "token", "password", "secret", "api key", "api_key", "apikey")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ANY_DOMAIN = re.compile(r"[\w-]++(?:\.[\w-]++)++")
ANY_LOCAL_END = re.compile(r"[\w.%+-]{1,64}\Z")
DIGITS = re.compile(r"[0-9]++")
IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What follows "://" when an address carries a user name.
USER_ADDRESS = re.compile(r"[^\s/@:?#<>\"']{1,256}+(?::[^\s/@<>\"']{0,256}+)?@[\w.-]++(?::[0-9]++)?")
PERSONAL_ADDRESS = re.compile(r"[\w.%+@()-]*\w")
IDENTIFIER = re.compile(r"(?: ?(?:number|no\.?|nr\.?|id))?[\"']?\s{0,3}(?:[:=#]|is\s)\s{0,3}[\"']?([A-Za-z0-9][A-Za-z0-9_/+.-]{4,}[A-Za-z0-9])",
                        re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


@lru_cache(maxsize=1)
def anchors():
    """The automaton over all anchors."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for text in "@+0123456789":
        found.add_word(text, "digit" if text.isdigit() else text)
    found.add_word("://", "scheme")
    for kind, words in (("personal", PERSONAL_SCHEMES), ("cue", CUES)):
        for word in words:
            for text in {word, word.capitalize(), word.title(), word.upper()}:
                found.add_word(text, (kind, len(text)))
    found.make_automaton()
    return found


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of all spans in order; kinds are places in ``KINDS`` and ends are exclusive."""
    found = []
    after_at = email_end = digits_end = ip_end = card_end = 0
    for last, anchor in anchors().iter(text):
        if anchor == "digit":
            if last >= card_end and (number := CARD.match(text, last)):
                card_end = number.end()
                digits = number.group().replace(" ", "").replace("-", "") if card_end - last >= 16 else ""
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((2, last, card_end))
            if last >= digits_end:
                digits_end = DIGITS.match(text, last).end()
                if last >= ip_end and text[digits_end:digits_end + 1] == "." and (address := IP.match(text, last)):
                    ip_end = address.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in address.groups()):
                        found.append((1, last, ip_end))
        elif anchor == "@":
            before = text[max(after_at, email_end):last]
            start, domain = last - len(before) + len(before.rstrip(LOCAL)), DOMAIN.match(text, last + 1)
            if start < last and domain:
                email_end = domain.end()
                found.append((0, start, email_end))
            elif (domain := ANY_DOMAIN.match(text, last + 1)) and (local := ANY_LOCAL_END.search(before[-64:])):
                # Letters of any language on either side.
                found.append((4, last - len(local.group()), domain.end()))
            after_at = last + 1
        elif anchor == "+":
            if (number := PHONE.match(text, last)) and 8 <= sum(map(str.isdigit, number.group())) <= 15:
                found.append((3, last, number.end()))
        elif anchor == "scheme":
            if address := USER_ADDRESS.match(text, last + 1):
                scheme = text[max(0, last - 22):last - 2]
                found.append((4, last - 2 - len(scheme) + len(scheme.rstrip(LOCAL)), address.end()))
        else:
            kind, length = anchor
            start = last + 1 - length
            if start and text[start - 1].isalnum():
                continue
            if kind == "personal":
                if address := PERSONAL_ADDRESS.match(text, last + 1):
                    found.append((4, start, address.end()))
            elif (value := IDENTIFIER.match(text, last + 1)) and any(map(str.isdigit, value.group(1))):
                found.append((5, *value.span(1)))
    return sorted(set(found))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id``, ``text``); other columns are ignored.

    ``spans`` is an array of ``kind, start, end`` in the order of ``KINDS``, then of ``start``.  Places
    count code points and ``end`` is exclusive.  Spans of one of the first four kinds don't overlap
    each other.  Null and empty texts have no spans.  Repeated rows have equal spans.
    """
    ship_package(docs.sparkSession)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in slices(batches):
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in personal_data(t.decode(errors="replace"))] for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(spans, pa.list_(span))], names=["doc_id", "spans"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of patterned spans of each kind, their digest, and all spans."""
    found = find_personal_data(documents(spark, folder))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in PATTERNED]
    patterned = F.filter("spans", lambda s: s["kind"].isin(*PATTERNED))
    return found.select("doc_id", *counts, F.sha2(listed(patterned), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
