"""Detect credentials in text by pattern matching and by decoding and validating candidates.

The scan is a single pass with no shuffle. A linear-time regex first filters out texts that cannot
contain a secret, so only the remaining texts are scanned in Python.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.key_formats import (
    max_key_size,
    from_base64,
    is_signed_token,
    detect_private_key,
)
from kerbstone.llm.tasks import make_text_udf

_SECRET_NAMES = "password|passwd|secret|token|api_?key"

# Secrets reported without further validation: kind -> (regex capturing the secret, minimum length).
PATTERNS = {
    "assign": (
        re.compile(rf"""(?ai:{_SECRET_NAMES})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}

_PREFILTER_PATTERN = rf"""(?i:{_SECRET_NAMES})["']? *[:=]|AKIA|[A-Za-z0-9+/_-]{{24}}|(?:[0-9A-Fa-f]{{2}}:){{8}}"""

# A key may wrap across indented lines. The line breaks are escaped in JSON strings and collapsed
# to spaces in text extracted from web pages.
_LINE_WRAP_PATTERN = r"[ \t]*+(?:\r?\n|(?:\\r)?\\n)?+[ \t]*+"
_MAX_WRAP = 1000
_WORD_START = r"(?:(?<![A-Za-z0-9+/])|(?<=\\n))"
_PADDING = re.compile("={0,2}")
# Config files embed entire PEM files as base64. These start with the encoding of "-----BEGIN".
_ENCODED_PEM = re.compile("LS0tLS1CRUdJT[A-Za-z0-9+/]+={0,2}")
_JWT_PATTERN = re.compile(
    r"(?<![\w-])(?=(e[wy][\w-]{10,}+\.[\w-]*+\.[\w-]{43,}))", re.ASCII
)

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    """A detected secret's kind and code point offsets in the text. The end is exclusive."""

    kind: str
    start: int
    end: int


class _Encoding(NamedTuple):
    """A key encoding, defined by its prefix pattern, line pattern and decoder."""

    opening: re.Pattern
    line: re.Pattern
    decode: Callable[[str], bytes]
    digit_bits: int

    def digits_for(self, size: int) -> int:
        return -(-8 * size // self.digit_bits)

    def read(self, text: str, position: int, size: int) -> tuple[bytes, list[int]]:
        """Decode up to ``size`` bytes across wrapped lines; also return each digit's offset."""
        num_digits, offsets = self.digits_for(size), []
        while len(offsets) < num_digits:
            if not (
                match := self.line.match(
                    text, position, position + num_digits + _MAX_WRAP
                )
            ):
                break
            offsets.extend(range(*match.span(1))[: num_digits - len(offsets)])
            position = match.end()
        return self.decode("".join(text[offset] for offset in offsets)), offsets


# The lookaheads match the start of a DER sequence or the OpenSSH magic bytes in each encoding.
_ENCODINGS = (
    _Encoding(
        re.compile(rf"{_WORD_START}(?=M[A-I]|b3BlbnNzaC1r)[\w+/-]{{24}}", re.ASCII),
        re.compile(rf"{_LINE_WRAP_PATTERN}((?:[\w+/]|-(?!----))+)", re.ASCII),
        from_base64,
        digit_bits=6,
    ),
    _Encoding(
        re.compile(
            rf"(?:{_WORD_START}|(?<=0x))(?=30|6[Ff]:?70)(?::?[0-9A-Fa-f]{{2}}){{12}}"
        ),
        re.compile(rf":?{_LINE_WRAP_PATTERN}((?:[0-9A-Fa-f]{{2}})+)"),
        bytes.fromhex,
        digit_bits=4,
    ),
)


def scan_secrets(
    docs: DataFrame, text_col: str = "text", whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column of (kind, start, end) spans, sorted by start offset.

    Matches for ``PATTERNS`` are reported without further validation. An assignment's span covers
    its value or, with ``whole_matches``, runs from the matched keyword to the end of the value.
    Private keys (base64 or hex) and signed tokens are reported only if they decode and parse.
    Spans of different kinds may overlap. Null and empty texts have no spans.
    Each row is scanned in full and independently, so duplicate rows produce duplicate results.
    """
    result_type = "array<struct<kind string, start long, end long>>"
    scan_fn = partial(_scan_texts, whole_matches=whole_matches)
    scan_udf = make_text_udf(docs.sparkSession, scan_fn, result_type)
    return docs.withColumn("secrets", scan_udf(text_col))


def redact_spans(text: Column, secrets: Column, marker: str = "[SECRET]") -> Column:
    """Replace each run of overlapping spans in the text with a single marker."""

    def redact_span(acc: Column, span: Column) -> Column:
        prefix = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        segment = F.when(span["start"] >= acc["end"], F.concat(prefix, F.lit(marker)))
        return F.struct(
            F.concat_ws("", acc["text"], segment).alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    def append_suffix(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    initial_value = F.struct(
        F.lit("").alias("text"), F.lit(0).cast("long").alias("end")
    )
    return F.aggregate(secrets, initial_value, redact_span, append_suffix)


def find_secrets(text: str, whole_matches: bool = False) -> list[Span]:
    """Return a text's secret spans sorted by start offset, with ties in ``PATTERNS`` order."""
    spans = [
        *_pattern_spans(text, whole_matches),
        *_key_spans(text),
        *_encoded_file_spans(text),
    ]
    return sorted([*spans, *_token_spans(text)], key=lambda span: span.start)


def _scan_texts(texts: pa.Array, whole_matches: bool) -> pa.Array:
    candidates = pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
    )
    spans = [
        find_secrets(text, whole_matches) if text else []
        for text in candidates.to_pylist()
    ]
    return pa.array(spans, _SPANS_ARROW_TYPE)


def _pattern_spans(text: str, whole_matches: bool) -> Iterator[Span]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                yield Span(kind, *match.span(0 if whole_matches else 1))


def _key_spans(text: str) -> Iterator[Span]:
    for encoding in _ENCODINGS:
        for start in map(re.Match.start, encoding.opening.finditer(text)):
            header, _ = encoding.read(text, start, size=8)
            data, offsets = encoding.read(text, start, max_key_size(header))
            if key := detect_private_key(data):
                kind, size = key
                end = offsets[encoding.digits_for(size) - 1] + 1
                yield Span(kind, start, _PADDING.match(text, end).end())


def _encoded_file_spans(text: str) -> Iterator[Span]:
    for candidate in _ENCODED_PEM.finditer(text):
        if key_span := next(
            _key_spans(from_base64(candidate[0]).decode("latin-1")), None
        ):
            yield Span(key_span.kind, *candidate.span())


def _token_spans(text: str) -> Iterator[Span]:
    for candidate in _JWT_PATTERN.finditer(text):
        if is_signed_token(candidate[1]):
            yield Span("signed_token", *candidate.span(1))
