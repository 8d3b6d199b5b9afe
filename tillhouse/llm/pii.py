"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords. A small parser runs only
at those positions, expanding the anchor to the full match and validating it. Each PII kind resumes at the end of
its previous match, valid or not, so the runtime is linear in the text length.

Both operators are column functions, so they need no shuffle and leave rows and other columns unchanged. Texts
are never truncated, and results are deterministic.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce

from tillhouse.llm.batches import prepare_arrow_text

# PII kinds detected by format alone. The others require a URL scheme or a keyword.
BASE_KINDS = ("email", "ip", "card", "phone")

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def find_pii_spans(text: Column | str) -> Column:
    """Return an array of spans with `kind`, `start` and exclusive `end` in code points, ordered by kind, then start.

    Spans of the same kind never overlap, but those of different kinds may. A null or empty text has no spans.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_spans_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_anchor_automaton()
        for texts in batches:
            yield pa.array(
                [_find_spans(automaton, value.as_py()) for value in texts],
                pa.list_(_SPAN_TYPE),
            )

    return find_spans_udf(prepare_arrow_text(text))


def redact(text: Column | str) -> Column:
    """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`, merging overlapping spans.

    Text without PII, including null or empty text, is returned unchanged.
    """

    @arrow_udf("string")
    def redact_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_anchor_automaton()
        for texts in batches:
            yield pa.array(
                [_redact_text(automaton, value.as_py()) for value in texts], pa.string()
            )

    return coalesce(redact_udf(prepare_arrow_text(text)), text)


class _Match(NamedTuple):
    start: int
    end: int
    is_valid: bool = True


# A parser takes the text, the anchor's start and end offsets, and the lowest offset it may scan back to.
_Parser = Callable[[str, int, int, int], _Match | None]

_DIGITS = frozenset(string.digits)
_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_SPELLED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++", re.I | re.A
)
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_INFO = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@)")
_KEYWORD_SEPARATOR = re.compile(
    r"\.?(?: (?:number|no|nr|id)\b\.?)?(?: is\b)?[ \t:#=]{0,4}", re.I
)
_HOUSE_NUMBER_AND_STREET = re.compile(
    r"(?<![\w.,-])[0-9]{1,6}[A-Za-z]? (?:(?:[A-ZÀ-Þ][\w'.-]*|[0-9]+(?:st|nd|rd|th)) ){1,4}\Z"
)
_HOUSE_NUMBER_BEFORE = re.compile(r"(?<![\w.,-])[0-9]{1,6},? \Z")
_STREET_NAME_AFTER = re.compile(
    r" (?:(?:de|du|des|la) ){0,2}(?:[dl]')?[A-ZÀ-Þ][\w'-]*+(?: [A-ZÀ-Þ][\w'-]*+){0,3}"
)
_HOUSE_NUMBER_AFTER = re.compile(r" [0-9]{1,4}[a-z]?\b")
_MAX_STREET_CHARS = 80


def _find_run_start(
    text: str, end: int, floor: int, allowed_chars: frozenset[str]
) -> int:
    while end > floor and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _extract_digits(value: str) -> str:
    return "".join(filter(_DIGITS.__contains__, value))


def _is_whole_word(text: str, start: int, end: int) -> bool:
    return not text[start - 1 : start].isalnum() and not text[end : end + 1].isalpha()


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _parse_email(text: str, start: int, end: int, floor: int) -> _Match | None:
    local_start = _find_run_start(text, start, floor, _LOCAL_PART_CHARS)
    domain = _DOMAIN.match(text, end) if local_start < start else None
    return domain and _Match(local_start, domain.end())


def _parse_obfuscated_email(
    text: str, start: int, end: int, floor: int
) -> _Match | None:
    local_end = start - (text[start - 1 : start] == " ")
    local_start = _find_run_start(text, local_end, floor, _LOCAL_PART_CHARS)
    domain = _SPELLED_DOMAIN.match(text, end) if local_start < local_end else None
    return domain and _Match(local_start, domain.end())


def _parse_ip(text: str, start: int, _: int, floor: int) -> _Match | None:
    if not (
        address := _DOTTED_QUAD.match(
            text, _find_run_start(text, start, floor, _DIGITS)
        )
    ):
        return None
    octets = [octet.lstrip("0") for octet in address[0].split(".")]
    return _Match(
        *address.span(),
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, *_: int) -> _Match | None:
    if not (number := _DIGIT_GROUPS.match(text, start)):
        return None
    digits = _extract_digits(number[0])
    return _Match(*number.span(), 16 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(text: str, start: int, *_: int) -> _Match | None:
    number = _INTERNATIONAL_NUMBER.match(text, start)
    return number and _Match(*number.span(), 8 <= len(_extract_digits(number[0])) <= 15)


def _parse_url_credentials(text: str, _: int, end: int, __: int) -> _Match | None:
    credentials = _USER_INFO.match(text, end)
    return credentials and _Match(*credentials.span())


def _make_keyword_parser(regex: str, is_valid: Callable[[str], bool]) -> _Parser:
    """Build a parser for an identifier that matches `regex` and follows a keyword, as in `account no. 12345678`."""
    pattern = re.compile(regex)

    def parse(text: str, start: int, end: int, _: int) -> _Match | None:
        if not _is_whole_word(text, start, end):
            return None
        value = pattern.match(text, _KEYWORD_SEPARATOR.match(text, end).end())
        return value and _Match(*value.span(), is_valid(value[0]))

    return parse


def _parse_street_address(text: str, start: int, end: int, floor: int) -> _Match | None:
    """Match a house number and a capitalised street name: `12 Elm Street`, `12 rue du Port` or `Hauptstraße 12`."""
    floor = max(floor, start - _MAX_STREET_CHARS)
    if _is_whole_word(text, start, end):
        if prefix := _HOUSE_NUMBER_AND_STREET.search(text, floor, start):
            return _Match(prefix.start(), end)
        number = _HOUSE_NUMBER_BEFORE.search(text, floor, start)
        name = _STREET_NAME_AFTER.match(text, end)
        return number and name and _Match(number.start(), name.end())
    if text[start:end] not in _STREET_SUFFIXES or not (
        number := _HOUSE_NUMBER_AFTER.match(text, end)
    ):
        return None
    while start > floor and text[start - 1].isalpha():
        start -= 1
    return _Match(start, number.end(), text[start].isupper())


# English and French street types, and German street name suffixes.
_STREET_WORDS = tuple(
    "street st. avenue ave. road rd. boulevard blvd lane drive rue chemin".split()
)
_STREET_SUFFIXES = ("straße", "strasse", "gasse", "allee", "platz", "weg")

# The anchors and parser for each PII kind, in output order.
_DETECTORS: dict[str, tuple[tuple[str, ...], _Parser]] = {
    "email": (("@",), _parse_email),
    "ip": (tuple(f"{digit}." for digit in string.digits), _parse_ip),
    "card": (tuple(string.digits), _parse_card),
    "phone": (tuple(f"+{digit}" for digit in string.digits), _parse_phone),
    "spelled_email": (("[at]", "(at)"), _parse_obfuscated_email),
    "url_login": (("://",), _parse_url_credentials),
    "local_phone": (
        ("tel", "phone", "telephone", "mobile", "fax"),
        _make_keyword_parser(
            r"\(?[0-9][ ().0-9-]{5,20}[0-9]\b",
            lambda value: 7 <= len(_extract_digits(value)) <= 15,
        ),
    ),
    "iban": (
        ("iban",),
        _make_keyword_parser(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _is_iban
        ),
    ),
    "account": (
        ("account", "acct", "konto", "compte", "cuenta"),
        _make_keyword_parser(
            r"[0-9](?:[ -]?[0-9]){5,19}\b",
            lambda value: len(set(_extract_digits(value))) > 1,
        ),
    ),
    "national_id": (
        ("ssn", "social security", "social insurance"),
        _make_keyword_parser(
            r"[0-9]{3}[ -]?(?:[0-9]{2}[ -]?[0-9]{4}|[0-9]{3}[ -][0-9]{3})\b",
            lambda value: value[:3] != "000",
        ),
    ),
    "passport": (
        ("passport",),
        _make_keyword_parser(
            r"[A-Z0-9]{6,9}\b", lambda value: len(_extract_digits(value)) >= 5
        ),
    ),
    "street_address": (_STREET_WORDS + _STREET_SUFFIXES, _parse_street_address),
}


def _build_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_anchor = defaultdict(list)
    for kind, (anchors, parse) in _DETECTORS.items():
        for anchor in anchors:
            for variant in {
                anchor,
                anchor.upper(),
                anchor.title(),
                anchor.capitalize(),
            }:
                parsers_by_anchor[variant].append((kind, parse))
    automaton = ahocorasick.Automaton()
    for variant, parsers in parsers_by_anchor.items():
        automaton.add_word(variant, (len(variant), parsers))
    automaton.make_automaton()
    return automaton


def _find_spans(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[str, int, int]]:
    resume_offsets = defaultdict(int)
    spans_by_kind = defaultdict(list)
    for last_idx, (length, parsers) in automaton.iter(text):
        start = last_idx + 1 - length
        for kind, parse in parsers:
            if start >= resume_offsets[kind] and (
                match := parse(text, start, last_idx + 1, resume_offsets[kind])
            ):
                resume_offsets[kind] = match.end
                if match.is_valid:
                    spans_by_kind[kind].append((kind, match.start, match.end))
    return [span for kind in _DETECTORS for span in spans_by_kind.get(kind, ())]


def _redact_text(automaton: ahocorasick.Automaton, text: str) -> str | None:
    """Return the redacted text, or None if it has no PII, to avoid sending unchanged text back to the JVM."""
    parts, cursor = [], 0
    for kind, start, end in sorted(
        _find_spans(automaton, text), key=lambda span: (span[1], -span[2])
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None
