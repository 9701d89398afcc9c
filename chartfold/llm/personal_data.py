"""Detect and mask personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors for every PII kind: at-signs, URL schemes, digit pairs and
keywords that precede an identifier. A small parser for each kind then inspects only the text around its
anchors to find the match boundaries and validate the value. Runtime is linear in the text length.
"""

import re
import string
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from chartfold.llm.batches import with_text_results
from chartfold.llm.spans import mask_spans


class ParseResult(NamedTuple):
    """The span parsed around an anchor. It is never rescanned for the same kind, even if invalid."""

    start: int
    end: int
    valid: bool = True


# Arguments: (text, anchor start, anchor end, end of the previous span parsed for this kind)
Parser = Callable[[str, int, int, int], ParseResult | None]

_EMAIL_LOCAL_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_DIGITS = re.compile(r"[ ().0-9-]*[0-9]")
# Common card number formats. The lookahead allows overlapping matches.
_CARD_LAYOUT = re.compile(
    r"(?<![0-9])(?=([0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4,6}){2,3})(?![0-9]))"
)
# Matches the fewest complete digit groups that contain at least ten digits.
_SHORTEST_PHONE = re.compile(r"\+(?:[ ().-]*+[0-9]){10}(?:[.-]?[0-9]){0,5}+(?![0-9])")
_HANDLE = re.compile(r"[A-Za-z_][A-Za-z0-9_]{2,29}+(?![\w(@]|\.\w)")
_URL_REST = re.compile(r"""[^\s<>"']*[^\s<>"'.,;:!?)\]]""")
# Matches userinfo before the host, a profile path, or a user identifier in the query string.
_PERSONAL_URL = re.compile(
    r"^[^/?#]*@|/(?:~|@|(?:u|users?|profiles?|people)/)\w|[?&](?:e-?mail|user(?:name|id)?)=\w"
)
_KEYWORD_SUFFIX = r"(?i: ?(?:number|no\.?|nr\.?|id))?[ :#=.]{1,4}"


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _find_run_start(
    text: str, end: int, characters: frozenset[str] | str, floor: int
) -> int:
    while end > floor and text[end - 1] in characters:
        end -= 1
    return end


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _parse_email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    local_start = _find_run_start(text, start, _EMAIL_LOCAL_CHARACTERS, floor)
    domain = _DOMAIN.match(text, end)
    return (
        ParseResult(local_start, domain.end())
        if domain and local_start < start
        else None
    )


def _parse_ip(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = _DOTTED_QUAD.match(text, _find_run_start(text, start, string.digits, floor))
    if not match:
        return None
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return ParseResult(
        *match.span(), all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _GROUPED_DIGITS.match(text, start)
    return ParseResult(*match.span(), _is_card(match[0]))


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _PHONE_DIGITS.match(text, start + 1)
    return ParseResult(start, match.end(), 10 <= len(_extract_digits(match[0])) <= 15)


def _find_inner_cards(text: str, run: ParseResult) -> Iterator[tuple[int, int]]:
    last_end = run.start
    for match in _CARD_LAYOUT.finditer(text, run.start, run.end):
        if match.start() >= last_end and _is_card(match[1]):
            last_end = match.end(1)
            yield match.span(1)


def _find_inner_phones(text: str, run: ParseResult) -> Iterator[tuple[int, int]]:
    return (
        match.span() for match in _SHORTEST_PHONE.finditer(text, run.start, run.end)
    )


def _parse_handle(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = (start == 0 or text[start - 1].isspace()) and _HANDLE.match(text, end)
    return ParseResult(start, match.end()) if match else None


def _parse_url(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    match = _URL_REST.match(text, end)
    return (
        ParseResult(start, match.end(), bool(_PERSONAL_URL.search(match[0])))
        if match
        else None
    )


def _make_keyword_parser(
    value_pattern: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for a value that follows a keyword. The keyword must be a whole word."""
    pattern = re.compile(rf"{_KEYWORD_SUFFIX}({value_pattern})(?!\w)")

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        match = (start == 0 or not text[start - 1].isalnum()) and pattern.match(
            text, end
        )
        return ParseResult(*match.span(1), is_valid(match[1])) if match else None

    return parse


def _digit_pairs(*separators: str) -> list[str]:
    return [
        "".join(parts) for parts in product(string.digits, separators, string.digits)
    ]


def _case_variants(*words: str) -> list[str]:
    return [
        variant for word in words for variant in (word, word.capitalize(), word.upper())
    ]


# PII kind -> (anchors, parser)
KINDS: dict[str, tuple[Sequence[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": (_digit_pairs("."), _parse_ip),
    "card": (_digit_pairs("", " ", "-"), _parse_card),
    "phone": ([f"+{digit}" for digit in string.digits], _parse_phone),
    "handle": (["@"], _parse_handle),
    "url": (_case_variants("http://", "https://", "ftp://", "ssh://"), _parse_url),
    "local_phone": (
        _case_variants(
            "tel",
            "tél",
            "phone",
            "telephone",
            "téléphone",
            "telefon",
            "teléfono",
            "mobile",
            "fax",
        ),
        _make_keyword_parser(
            r"\(?[0-9][ ().0-9-]{5,22}[0-9]",
            lambda value: 7 <= len(_extract_digits(value)) <= 15,
        ),
    ),
    "iban": (
        _case_variants("iban"),
        _make_keyword_parser(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?", _is_iban
        ),
    ),
    "ssn": (
        [*_case_variants("ssn", "social security"), "Social Security"],
        _make_keyword_parser(
            r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}"
        ),
    ),
    "account": (
        _case_variants("account", "acct", "konto", "compte", "cuenta"),
        _make_keyword_parser(r"[0-9](?:[ -]?[0-9]){5,23}"),
    ),
}
# Adjacent numbers are parsed as a single invalid span. These kinds fall back to searching within that span.
INNER_KINDS = {
    "card": ("inner_card", _find_inner_cards),
    "phone": ("inner_phone", _find_inner_phones),
}

_KIND_ORDER = {
    kind: index
    for index, kind in enumerate(
        [*KINDS, *(inner_kind for inner_kind, _ in INNER_KINDS.values())]
    )
}
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (anchors, parse) in KINDS.items():
        for anchor in anchors:
            automaton.add_word(
                anchor, [*automaton.get(anchor, []), (kind, parse, len(anchor))]
            )
    automaton.make_automaton()
    return automaton


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the PII spans in ``text``, sorted by start offset and then by ``KINDS`` order."""
    spans, last_end = [], dict.fromkeys(KINDS, 0)
    for last_index, parsers in _build_automaton().iter(text):
        for kind, parse, length in parsers:
            start = last_index + 1 - length
            if start >= last_end[kind] and (
                result := parse(text, start, last_index + 1, last_end[kind])
            ):
                last_end[kind] = result.end
                if result.valid:
                    spans.append((kind, result.start, result.end))
                elif kind in INNER_KINDS:
                    inner_kind, find_inner_spans = INNER_KINDS[kind]
                    spans += [
                        (inner_kind, *span) for span in find_inner_spans(text, result)
                    ]
    return sorted(spans, key=lambda span: (span[1], _KIND_ORDER[span[0]]))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``, the ``(kind, start, end)`` of every PII match in the full text, with offsets in code points.

    Spans of the same kind never overlap (the leftmost is kept), but spans of different kinds may.
    Null or empty text yields an empty list. No shuffle is required.

    Returns one row per input row, including duplicates. An existing ``spans`` column is replaced.
    """

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [find_pii_spans(doc_text) for doc_text in texts.to_pylist()],
                _SPANS_TYPE,
            )
        ]

    return with_text_results(
        docs,
        text,
        detect_batch,
        "spans array<struct<kind: string, start: int, end: int>>",
    )


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``masked_text``, with each span replaced by a placeholder such as ``[EMAIL]``, or null if no PII is found."""

    def mask_or_none(doc_text: str) -> str | None:
        spans = find_pii_spans(doc_text)
        return mask_spans(doc_text, spans) if spans else None

    def mask_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(map(mask_or_none, texts.to_pylist()), pa.string())]

    return with_text_results(docs, text, mask_batch, "masked_text string")
