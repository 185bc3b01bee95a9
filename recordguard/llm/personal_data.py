"""Personal data in texts: patterns propose spans, checksums confirm them, context words weigh them.

Kinds are ``email``, ``ip`` (each part at most 255), ``card`` (14 to 19 digits
that pass the Luhn check), ``phone`` (10 to 15 digits after a plus sign) and
``iban`` (remainder 1 when divided by 97). A pattern's matches are taken from left
to right without overlap; one that fails its check is dropped and not retried,
except that an ``iban`` may begin inside what was no account number.
Words near a span that name its kind raise its score, and words that name
something else, such as an order number, lower it.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordguard.llm.words import in_pieces

KINDS = ("email", "ip", "card", "phone", "iban")
CONTEXT = 48

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Each search starts at a run's first digit, so a long run is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_ANY_DIGIT = re.compile(r"[0-9]")

_BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9}
_FOR = {
    "email": re.compile(r"mail|contact|write to|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|host|login|server", re.I),
    "card": re.compile(r"card|visa|payment|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|call|\btel|mobile|fax|whatsapp", re.I),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta", re.I),
}
_AGAINST = re.compile(r"version|order|invoice|serial|isbn|example|build", re.I)


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def iban_valid(text: str) -> bool:
    moved = text[4:] + text[:4]
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str):
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _ibans(text: str):
    at = 0
    while match := _IBAN.search(text, at):
        found = match.group()
        while found and not iban_valid(found.replace(" ", "")):  # words in capitals may follow
            found = found.rpartition(" ")[0]
        at = match.start() + max(1, len(found))
        if found:
            yield match.start(), at


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of every span, by start and then kind; offsets count characters."""
    spans = [("email", a, b) for a, b in _emails(text)]
    if _ANY_DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m.group().split(".")):
                spans.append(("ip", m.start(), m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m.group())) <= 19 and luhn(d):
                spans.append(("card", m.start(), m.end()))
        if "+" in text:
            spans += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
        spans += [("iban", a, b) for a, b in _ibans(text)]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [(k, a, b, _score(text, k, a, b)) for k, a, b in spans]


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT // 2]
    return round(min(1.0, _BASE_SCORE[kind] + 0.2 * bool(_FOR[kind].search(near))) - 0.3 * bool(_AGAINST.search(near)), 2)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def _find(batches):
    for batch in in_pieces(batches, "text"):
        found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t or "")] for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, _SPANS)], names=["id", "spans"])


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key and ``spans``, an array of ``kind``, ``start``, ``end``, ``score``.

    Spans are ordered by start and then by kind as listed in ``KINDS``; ``end`` is
    exclusive. A null text counts as empty and has no spans. ``key`` must be an
    integer. Other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    schema = "id long, spans array<struct<kind: string, start: long, end: long, score: double>>"
    return rows.mapInArrow(_find, schema).withColumnRenamed("id", key)
