"""PII detection in a single text: identifiers validated by format, and candidates that need context to classify."""

from __future__ import annotations

import re
import string
from collections.abc import Collection, Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
# Suffixes of variable names and config keys that hold credentials.
CREDENTIAL_NAMES = (
    "password",
    "passwd",
    "secret",
    "token",
    "apikey",
    "accesskey",
    "secretkey",
    "privatekey",
)
# Minimum digits for a candidate that has no @ and is not a key. Filters out years, prices and version numbers.
MIN_CANDIDATE_DIGITS = 6
CONTEXT_CHARS = 60

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Common card number formats: contiguous digits, or four groups where the first can't be a recent year.
_FORMATTED_CARD = re.compile(
    r"(?<!\w)(?<![0-9][.-])(?:[0-9]{13,19}|(?:2[2-7]|[3-6][0-9])[0-9]{2}(?:[ -][0-9]{4}){3})(?!\w|[.-][0-9])",
    re.ASCII,
)
# A plus sign followed by as many complete digit groups as fit in a phone number.
_LEADING_PHONE = re.compile(
    r"(?<!\w)\+[0-9](?:[ ().-]{0,3}[0-9]){8,14}(?!\w|[.-][0-9])", re.ASCII
)
# At least 20 hexadecimal or base64 characters, including at least one digit.
_KEY = re.compile(r"(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+")
_ASSIGNED_KEY = re.compile(rf"""[:=][ \t]*+["']?({_KEY.pattern})""")
# A run of identifier characters containing a digit or an @, plus any space-separated digit groups that follow it.
_CANDIDATE = re.compile(
    r"(?<![\w@.%+/()-])[A-Za-z_.%+/()-]*+[0-9@][\w@.%+/()-]*+(?: \(?[0-9][0-9./()-]*+)*+",
    re.ASCII,
)
_DIGIT_OR_AT = re.compile(r"[0-9@]")
_CONTEXT_TOKEN = re.compile(r"[^\W\d]+|[^\w\s]")
# Thai, Lao, Japanese and Chinese put no spaces between words, so each character is treated as a separate token.
_UNSPACED_SCRIPTS = "\u0e00-\u0eff\u3040-\u9fff"
_WORD = re.compile(rf"([^\W_{_UNSPACED_SCRIPTS}]+)|[{_UNSPACED_SCRIPTS}]")
_MASK_CHAR = "\0"


class Span(NamedTuple):
    """The code point range ``[start, end)`` of a text. ``kind`` is None for an unclassified candidate."""

    kind: str | None
    start: int
    end: int


class Mention(NamedTuple):
    """A span with its value and lexical context patterns. ``proven`` is true if its format alone validates it."""

    kind: str | None
    start: int
    end: int
    proven: bool
    value: str
    patterns: list[str]


def find_validated_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each of ``PII_KINDS`` that pass validation, in linear time.

    IP octets must be at most 255, cards need 13 to 19 digits and a valid Luhn checksum, and phone numbers need a plus
    sign and 9 to 15 digits. Substrings of an invalid match are not retried. Spans of different kinds may overlap.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans


def find_assigned_secrets(text: str) -> Iterator[Span]:
    """Yield keys assigned to a name ending in one of ``CREDENTIAL_NAMES``. Other key-like values could be checksums."""
    for match in _ASSIGNED_KEY.finditer(text):
        name = text[max(match.start() - CONTEXT_CHARS, 0) : match.start()].rstrip(
            " \t\"'"
        )
        if re.sub("[ _-]", "", name).lower().endswith(CREDENTIAL_NAMES):
            yield Span(SECRET, *match.span(1))


def find_adjacent_number_spans(masked_text: str) -> list[Span]:
    """Find card and phone numbers adjacent to another number. Validated spans must already be masked."""
    cards = [
        Span("card", *match.span())
        for match in _FORMATTED_CARD.finditer(masked_text)
        if _is_card(match[0])
    ]
    return cards + [
        Span("phone", *match.span())
        for match in _LEADING_PHONE.finditer(_mask_spans(masked_text, cards))
    ]


def form_of(text: str) -> str:
    """Replace each word with its length-preserving word shape: ``Kim 12 b3`` has the form ``AAA 99 xx``."""
    return _WORD.sub(
        lambda match: _word_shape(match[1]) * len(match[1]) if match[1] else "·", text
    )


def extract_mentions(text: str, forms: Collection[str] = ()) -> list[Mention]:
    """Extract validated spans and assigned secrets, then identifier-like candidates from the remaining text.

    Whole words that match one of the non-empty ``forms`` are also candidates, anywhere in the text. Their patterns use
    separate placeholders, so that a phone number pattern doesn't match a day of the month.
    """
    if not forms and not _DIGIT_OR_AT.search(text):
        return []
    validated_spans = [*find_validated_spans(text), *find_assigned_secrets(text)]
    spans = validated_spans + find_adjacent_number_spans(
        _mask_spans(text, validated_spans)
    )
    spans += _find_candidates(_mask_spans(text, spans))
    masked_text = _mask_spans(text, spans)
    form_spans = (
        sorted(
            set(_find_form_matches(text, forms))
            - {span._replace(kind=None) for span in spans}
        )
        if forms
        else []
    )
    # Patterns are stored and shown to users, so they must not leak a neighbouring identifier. Candidates without a
    # digit or an @ stay unmasked, since they are mostly the ordinary words that patterns are built from.
    context = _mask_spans(
        masked_text,
        [
            span
            for span in form_spans
            if _DIGIT_OR_AT.search(text, span.start, span.end)
        ],
    )
    values = (text[start:end] for _, start, end in spans)
    mentions = [
        Mention(
            *span,
            index < len(validated_spans),
            value,
            _context_patterns(context, span, _shape(value)),
        )
        for index, (span, value) in enumerate(zip(spans, values))
    ]
    for span in form_spans:
        value = text[span.start : span.end]
        # The context of a longer identifier doesn't apply to its substrings.
        overlaps_mask = _MASK_CHAR in masked_text[span.start : span.end]
        mentions.append(
            Mention(
                *span,
                False,
                value,
                (
                    []
                    if overlaps_mask
                    else _context_patterns(context, span, _short_shape(value))
                ),
            )
        )
    return mentions


def _word_shape(word: str) -> str:
    return (
        "9"
        if word.isdigit()
        else "x" if not word.isalpha() else "A" if word[0].isupper() else "a"
    )


def _find_form_matches(text: str, forms: Collection[str]) -> Iterator[Span]:
    """Yield all spans that match one of ``forms`` without splitting a word. Spans may overlap."""
    text_form = form_of(text)
    for form in forms:
        start = -1
        while (start := text_form.find(form, start + 1)) >= 0:
            bounds = start, start + len(form)
            if not any(
                0 < pos < len(text_form) and text_form[pos - 1 : pos + 1].isalnum()
                for pos in bounds
            ):
                yield Span(None, *bounds)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Matches the domain first, since matching from the left takes quadratic time on long words."""
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, domain.end())


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _find_candidates(text: str) -> Iterator[Span]:
    for match in _CANDIDATE.finditer(text):
        right_trimmed = match[0].rstrip("_.%+/()-")
        value = right_trimmed.lstrip("_.%/)-" if ")" in right_trimmed else "_.%/()-")
        if (
            len(_extract_digits(value)) >= MIN_CANDIDATE_DIGITS
            or "@" in value[1:-1]
            or _KEY.fullmatch(value)
        ):
            end = match.start() + len(right_trimmed)
            yield Span(None, end - len(value), end)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for _, start, end in sorted(spans, key=lambda span: span.start):
        parts += text[cursor:start], _MASK_CHAR * (end - max(start, cursor))
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _shape(value: str) -> str:
    return (
        "<address>"
        if "@" in value
        else "<code>" if any(map(str.isalpha, value)) else "<number>"
    )


def _short_shape(value: str) -> str:
    return (
        _shape(value).replace("<", "<short ")
        if _DIGIT_OR_AT.search(value)
        else "<words>"
    )


def _context_patterns(context: str, span: Span, placeholder: str) -> list[str]:
    """Build a pattern for each token window that contains a word: 1 to 3 tokens before, 1 on each side, and 2 after."""
    left_text = context[max(span.start - CONTEXT_CHARS, 0) : span.start].rpartition(
        _MASK_CHAR
    )[2]
    right_text = context[span.end : span.end + CONTEXT_CHARS].partition(_MASK_CHAR)[0]
    left, right = (
        _CONTEXT_TOKEN.findall(side.lower()) for side in (left_text, right_text)
    )
    windows = (
        (left[-1:], []),
        (left[-2:], []),
        (left[-3:], []),
        (left[-1:], right[:1]),
        ([], right[:2]),
    )
    word_windows = (
        (before, after)
        for before, after in windows
        if any(token.isalpha() for token in before + after)
    )
    return sorted(
        {" ".join([*before, placeholder, *after]) for before, after in word_windows}
    )
