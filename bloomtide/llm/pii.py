"""Detect PII, including obfuscated PII, and report its exact offsets in the source text.

A pipeline of transducers normalizes homoglyphs, spelled-out digits and "at" and "dot" obfuscations. Each
step records its edits, so a match in the normalized text can be mapped back to the source.
"""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomtide.llm.documents import add_row_keys
from bloomtide.llm.spans import redact
from bloomtide.llm.words import make_text_udf

PII_KINDS = ("email", "ip", "card", "phone")

# The digits from zero to nine in English, German, Spanish and French.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = f"(?:{'|'.join(_DIGIT_BY_NAME)})"

# Cyrillic letters, Greek letters and punctuation that NFKC does not fold to ASCII, with their ASCII look-alikes.
_HOMOGLYPHS = (
    ("аеіјкорсѕухАВЕІЈКМНОРСЅТУХ", "aeijkopcsyxABEIJKMHOPCSTYX"),
    ("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX"),
    ("‐‑‒–−。·", "-----.."),
)

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_OPEN, _CLOSE = r" ?[\[({<] ?", r" ?[\])}>] ?"
_AT_WORD, _DOT_WORD = "(?:at|arroba|arobase|@)", r"(?:dot|punkt|punto|point|\.)"
_OBFUSCATED_DOT_PATTERN = rf"(?:{_OPEN}{_DOT_WORD}{_CLOSE}| dot |_dot_)"

# Texts that do not match contain no plain or obfuscated identifiers and can skip the Python scan.
_PREFILTER_PATTERN = rf"(?i)[0-9@]|[^\x00-\x7f\xc0-\xff]|{_OPEN}{_AT_WORD}{_CLOSE}|_at_|{_OBFUSCATED_DOT_PATTERN}|(?:{_DIGIT_NAME_PATTERN}[ ().-]+){{3}}"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "disguised": pa.bool_(),
    }
)


class Edit(NamedTuple):
    """A span in a transducer's output and the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    pattern: re.Pattern
    replace: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits, length_delta = [Edit(0, 0, 0, 0)], 0

        def replace_match(match: re.Match) -> str:
            nonlocal length_delta
            replacement, start = self.replace(match[0]), match.start() + length_delta
            edits.append(Edit(start, start + len(replacement), *match.span()))
            length_delta += len(replacement) - len(match[0])
            return replacement

        return self.pattern.sub(replace_match, text), edits


def _parse_spelled_digits(run: str) -> str:
    """Convert spelled-out digits to numerals. Leave a run of only "un" unchanged, as it is usually an article."""
    names = re.split("[ -]", run.lower())
    return (
        run
        if set(names) == {"un"}
        else "".join(_DIGIT_BY_NAME.get(name, name) for name in names)
    )


# A bare "at" is common in prose, so it is only replaced before a domain whose dot is also obfuscated.
_DEOBFUSCATION_STEPS = (
    Transducer(re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]+"), lambda _: ""),
    Transducer(
        re.compile("[\ufb00-\ufb06]"),
        lambda ligature: unicodedata.normalize("NFKC", ligature),
    ),
    Transducer(
        re.compile(rf"(?i)\b{_DIGIT_NAME_PATTERN}\b(?:[ -]{_DIGIT_NAME_PATTERN}\b)*"),
        _parse_spelled_digits,
    ),
    Transducer(re.compile(r"(?i)\bplus ?(?=[0-9])"), lambda _: "+"),
    Transducer(
        re.compile(
            rf"(?i){_OPEN}{_AT_WORD}{_CLOSE}|_at_| @ | at (?=[a-z0-9-]+{_OBFUSCATED_DOT_PATTERN}[a-z])"
        ),
        lambda _: "@",
    ),
    Transducer(re.compile(f"(?i){_OBFUSCATED_DOT_PATTERN}"), lambda _: "."),
)


def build_homoglyph_table() -> dict[int, str]:
    """Build a table mapping compatibility forms, non-ASCII digits and homoglyphs to single ASCII characters."""
    table = {
        ord(glyph): ascii_char
        for glyphs, ascii_chars in _HOMOGLYPHS
        for glyph, ascii_char in zip(glyphs, ascii_chars, strict=True)
    }
    for code_point in range(0x80, 0x20000):
        normalized = str(
            unicodedata.decimal(
                chr(code_point), unicodedata.normalize("NFKC", chr(code_point))
            )
        )
        if len(normalized) == 1 and normalized.isascii():
            table[code_point] = normalized
    return table


def _to_source_span(edits: list[Edit], start: int, end: int) -> tuple[int, int]:
    """Map a transducer's output span to input offsets. Partly covered replacements are included in full."""
    first, last = (
        edits[bisect_right(edits, offset, key=lambda edit: edit.start) - 1]
        for offset in (start, end - 1)
    )
    source_start = (
        first.source_start
        if start < first.end
        else first.source_end + start - first.end
    )
    return source_start, last.source_end + max(end - last.end, 0)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Match each "@domain" and extend it left over the local part. Matching the local part first is quadratic."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_CHARS))
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", *span) for span in _find_email_spans(text))
    for match in _IP_RE.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD_RE.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE_RE.finditer(text):
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            yield "phone", *match.span()


def find_pii_spans(
    text: str, homoglyphs: Mapping[int, str]
) -> list[tuple[str, int, int, bool]]:
    """Return the kind, start and end of each identifier in ``text``, and whether it was obfuscated."""
    normalized = text.translate(homoglyphs)
    edit_history = []
    for transducer in _DEOBFUSCATION_STEPS:
        normalized, edits = transducer.apply(normalized)
        edit_history.append(edits)
    deobfuscated_spans = set()
    for kind, start, end in _find_identifiers(normalized):
        for edits in reversed(edit_history):
            start, end = _to_source_span(edits, start, end)
        deobfuscated_spans.add((kind, start, end))
    raw_spans = (
        deobfuscated_spans if normalized == text else set(_find_identifiers(text))
    )
    spans = sorted(
        raw_spans | deobfuscated_spans,
        key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]),
    )
    return [(*span, span not in raw_spans) for span in spans]


def find_personal_data(documents: DataFrame, marker: str = "[PERSONAL]") -> DataFrame:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers, without a shuffle.

    IPv4 octets must be at most 255, card numbers need 14 to 19 digits that pass the Luhn check, and phone
    numbers need 10 to 15 digits. Each kind is matched left to right without overlap, and a match that fails
    validation is not retried with a shorter span.

    Returns ``spans`` (kind, start, end, disguised) as code point offsets into the source, sorted by start and
    then in ``PII_KINDS`` order, and the ``redacted`` text. Matches in the raw text are always reported;
    deobfuscation only adds spans. Null or empty texts have no spans and are returned unchanged. Detection
    depends only on the text, so ids may be null or duplicated.
    """
    homoglyphs = build_homoglyph_table()

    def scan_batch(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, None
        ).to_pylist()
        return pa.array(
            [find_pii_spans(text, homoglyphs) if text else [] for text in candidates],
            pa.list_(_SPAN_TYPE),
        )

    spans = make_text_udf(
        scan_batch, "array<struct<kind string, start int, end int, disguised boolean>>"
    )("text")
    with_spans = add_row_keys(documents).withColumn("spans", spans)
    return with_spans.select(
        "doc_id",
        "spans",
        redact(F.col("text"), F.col("spans"), marker).alias("redacted"),
        "document",
    )
