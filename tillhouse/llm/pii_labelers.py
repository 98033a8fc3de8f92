"""Candidate PII span generation and the weak labelers that vote on the candidates.

Candidate generation favors recall. Each labeler then returns 1 for PII, -1 for not PII, or 0 to abstain.
All patterns run in time linear in the text length, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_PII_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*BASE_PII_KINDS, "iban", "ssn", "secret", "name", "address")
CONTEXT_CHARS, CONTEXT_WORDS = 48, 3

EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
OBFUSCATED_EMAIL_DOMAIN_PATTERN = re.compile(
    r"[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++"
)
BASE_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
EXTENDED_PATTERNS = {
    "phone": re.compile(
        r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}"
    ),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    "ssn": re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    "secret": re.compile(
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{8,}+"
    ),
    "address": re.compile(r"\b[0-9]{1,5}(?: [A-Z][a-z]++){2,4}"),
}
DIGIT_PATTERN = re.compile(r"[0-9]")
NAME = re.compile(r"[A-ZÀ-Ý](?=([a-zß-ÿ]++ [A-ZÀ-Ý][a-zß-ÿ]++))")
WORD_PATTERN = re.compile(r"[^\W\d_]+")

# Standard format of each PII kind.
STANDARD_FORMATS = {
    "email": re.compile(r"[\w.%+-]++(?:@| ?[\[(]at[\])]).*[A-Za-z]{2}"),
    "ip": re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
    "card": re.compile(
        r"[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
    ),
    "phone": re.compile(
        r"\+[0-9][ ().0-9-]{7,20}|(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}"
    ),
    "iban": EXTENDED_PATTERNS["iban"],
    "ssn": EXTENDED_PATTERNS["ssn"],
    "secret": re.compile(
        r"A[KS]IA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|(?:xox[abp]|sk)[_-][\w-]{16,}"
    ),
}

# Gazetteers: common names, and the words and prefixes that are typical of each kind.
GIVEN_NAMES = frozenset("""
    alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel david elizabeth emma
    francisco hans isabel james javier jean jennifer john josé joseph juan julia jürgen karen klaus laura linda
    louis lucía manuel maria marie mary maría michael michel monika nathalie patricia paul peter petra philippe
    pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
    """.split())
FAMILY_NAMES = frozenset("""
    anderson becker bernard brown davis dubois durand fernández fischer garcia garcía gonzález hoffmann johnson
    jones laurent lefebvre leroy lópez martin martínez meyer miller moore moreau müller pérez petit rodríguez
    sánchez schmidt schneider schulz smith taylor wagner weber williams wilson
    """.split())
STREET_SUFFIXES = frozenset(
    "avenue boulevard court drive lane place road square street way".split()
)
TOP_LEVEL_DOMAINS = frozenset("com de edu es eu fr gov info io net org uk".split())
KNOWN_PREFIXES = {
    "card": ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65"),
    "phone": ("+1", "+33", "+34", "+41", "+43", "+44", "+49", "+52"),
    "iban": ("AT", "BE", "CH", "DE", "ES", "FR", "GB", "IT", "NL"),
    "secret": ("AIza", "AKIA", "ASIA", "ghp_", "sk-", "sk_", "xox"),
}
PLACEHOLDER_PREFIXES = ("0.0.0.0", "127.", "255.255.", "000-", "1234", "xxxx")
NON_PII_WORDS = frozenset(
    "airport bank changeme company foundation hotel institute license noreply placeholder public university".split()
)

# Context keywords that typically precede each PII kind, and those that precede non-PII identifiers.
PII_CUES = {
    "email": frozenset("contact correo courriel email mail reach write".split()),
    "ip": frozenset("client host ip login".split()),
    "card": frozenset(
        "amex card carte karte kreditkarte mastercard tarjeta visa".split()
    ),
    "phone": frozenset(
        "call cell fax handy mobile móvil phone tel telefon teléfono téléphone".split()
    ),
    "iban": frozenset("account compte cuenta iban konto".split()),
    "ssn": frozenset("security ssn".split()),
    "secret": frozenset(
        "apikey bearer contraseña key passe passwd password passwort pwd secret token".split()
    ),
    "name": frozenset(
        "dear dr frau herr madame monsieur mr mrs ms name prof señor señora signed".split()
    ),
    "address": frozenset("address adresse dirección live lives resides ship".split()),
}
NON_PII_CUES = frozenset(
    "article build checksum commit invoice isbn model order release serial sha version".split()
)


class Proposal(NamedTuple):
    """A span in code point offsets, end exclusive. Base spans count as PII regardless of the labelers' votes."""

    kind: str
    start: int
    end: int
    is_base: bool
    value: str
    before: str
    after: str


def generate_candidate_spans(text: str) -> Iterator[Proposal]:
    for kind, start, end, is_base_match in _find_pattern_matches(text):
        value = text[start:end]
        left_context = text[max(0, start - CONTEXT_CHARS) : start]
        yield Proposal(
            kind,
            start,
            end,
            is_base_match and _is_valid_base_pii(kind, value),
            value,
            left_context,
            text[end : end + 2],
        )


def _find_pattern_matches(text: str) -> Iterator[tuple[str, int, int, bool]]:
    yield from (
        ("email", *span, True)
        for span in _find_email_spans(text, EMAIL_DOMAIN_PATTERN, "")
    )
    if "at]" in text or "at)" in text:
        yield from (
            ("email", *span, False)
            for span in _find_email_spans(text, OBFUSCATED_EMAIL_DOMAIN_PATTERN, " ")
        )
    yield from (
        ("name", match.start(), match.end(1), False) for match in NAME.finditer(text)
    )
    for line_bounds in _find_lines_with_digits(text):
        for patterns in (BASE_PATTERNS, EXTENDED_PATTERNS):
            for kind, pattern in patterns.items():
                yield from (
                    (kind, *match.span(), patterns is BASE_PATTERNS)
                    for match in pattern.finditer(text, *line_bounds)
                )


def _find_email_spans(
    text: str, domain_pattern: re.Pattern[str], separator: str
) -> Iterator[tuple[int, int]]:
    """Match each domain first and scan backward from it, to avoid testing every word as a local part."""
    cursor = 0
    for domain in domain_pattern.finditer(text):
        preceding_text = text[cursor : domain.start()].removesuffix(separator)
        local_part_offset = len(preceding_text.rstrip(EMAIL_LOCAL_PART_CHARS))
        if local_part_offset < len(preceding_text):
            yield cursor + local_part_offset, domain.end()
        cursor = (
            domain.end() if local_part_offset < len(preceding_text) else domain.start()
        )


def _find_lines_with_digits(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while digit := DIGIT_PATTERN.search(text, end):
        line_break = text.find("\n", digit.end())
        end = len(text) if line_break < 0 else line_break
        yield text.rfind("\n", 0, digit.start()) + 1, end


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in DIGIT_PATTERN.findall(value)]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _has_valid_octets(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_base_pii(kind: str, value: str) -> bool:
    digits = _extract_digits(value)
    match kind:
        case "ip":
            return _has_valid_octets(value)
        case "card":
            return 16 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 8 <= len(digits) <= 15
    return True


def _tokenize(text: str) -> list[str]:
    return WORD_PATTERN.findall(text.lower())


def usual_form(span: Proposal) -> int:
    return int(
        span.kind in STANDARD_FORMATS
        and STANDARD_FORMATS[span.kind].fullmatch(span.value) is not None
    )


def check_digits(span: Proposal) -> int:
    digits = _extract_digits(span.value)
    match span.kind:
        case "ip":
            return 1 if _has_valid_octets(span.value) else -1
        case "card":
            return 1 if 15 <= len(digits) <= 19 and _passes_luhn(digits) else -1
        case "iban":
            compact = span.value.replace(" ", "")
            return (
                1
                if int(
                    "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
                )
                % 97
                == 1
                else -1
            )
        case "phone":
            return 0 if 7 <= len(digits) <= 15 else -1
    return 0


def fragment(span: Proposal) -> int:
    """Vote against a span that is part of a longer word or number."""
    continuation_pattern = r"\w|[.,/-][0-9]"
    return -int(
        any(
            re.match(continuation_pattern, context)
            for context in (span.before[:-3:-1], span.after)
        )
    )


def known_beginning(span: Proposal) -> int:
    if span.kind == "name":
        return int(_tokenize(span.value)[0] in GIVEN_NAMES)
    return int(
        len(span.value) > 10
        and span.value.startswith(KNOWN_PREFIXES.get(span.kind, ()))
    )


def known_ending(span: Proposal) -> int:
    suffixes = {
        "name": FAMILY_NAMES,
        "address": STREET_SUFFIXES,
        "email": TOP_LEVEL_DOMAINS,
    }.get(span.kind, frozenset())
    return int(not suffixes.isdisjoint(_tokenize(span.value)[-1:]))


def known_impersonal(span: Proposal) -> int:
    return -int(
        span.value.startswith(PLACEHOLDER_PREFIXES)
        or not NON_PII_WORDS.isdisjoint(_tokenize(span.value))
    )


def personal_cue(span: Proposal) -> int:
    return int(
        not PII_CUES[span.kind].isdisjoint(_tokenize(span.before)[-CONTEXT_WORDS:])
    )


def impersonal_cue(span: Proposal) -> int:
    return -int(not NON_PII_CUES.isdisjoint(_tokenize(span.before)[-CONTEXT_WORDS:]))


PATTERN_LABELERS = (usual_form, check_digits, fragment)
GAZETTEER_LABELERS = (known_beginning, known_ending, known_impersonal)
CONTEXT_LABELERS = (personal_cue, impersonal_cue)
LABELERS = (*PATTERN_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)


def apply_labelers(span: Proposal) -> list[int]:
    return [labeler(span) for labeler in LABELERS]


def extract_span_features(span: Proposal) -> list[str]:
    """Return the low-cardinality categorical features that the classifier uses in addition to the votes."""
    length_bucket = min(len(span.value) // 8, 4)
    digit_ratio_bucket = 3 * len(DIGIT_PATTERN.findall(span.value)) // len(span.value)
    is_assigned = span.before.rstrip(" \"'").endswith(("=", ":"))
    kind = span.kind
    return [
        kind,
        f"{kind} length {length_bucket}",
        f"{kind} digits {digit_ratio_bucket}",
        f"{kind} assigned {is_assigned}",
    ]
