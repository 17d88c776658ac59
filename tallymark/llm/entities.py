"""Detect personally identifiable information (PII) and credentials in text.

Each mention has a canonical ``value`` that does not depend on formatting: addresses and names are
case-normalized, and separators are stripped from numbers.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Common given names by script and gender, used to detect full names and as replacement names.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Ana Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah"
        " Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Maria Marie Mary Monika"
        " Olivia Patricia Petra Priya Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andreas Antonio Carlos Charles Daniel David Diego François George Hans Jacques James"
        " Javier John José Joseph Juan Klaus Louis Luis Matthew Michael Miguel Omar Paul Pedro"
        " Peter Pierre Raj Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
}
# Common Chinese surnames, then titles, which follow Chinese names and precede all others.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑"
_HAN_TITLES = "先生|女士|小姐"
_TITLES_BY_GENDER = {
    "female": r"(?:Mrs|Ms|Mme|Sra)\.?|Miss|Frau|Madame|Señora",
    "male": r"(?:Mr|Sr)\.?|Herrn?|Monsieur|Señor",
    None: r"(?:Dr|Prof)\.?",
}
# Surname particles and English street suffixes.
_PARTICLES = "da|de|del|den|der|di|la|le|van|von"
_STREET_TYPES = "Ave|Avenue|Blvd|Boulevard|Drive|Lane|Rd|Road|St|Street"

_TITLES = "|".join(_TITLES_BY_GENDER.values())
_GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_GIVEN_NAME_PATTERN = "|".join(_GENDER_BY_NAME)
_NAME_WORD = (
    rf"(?!(?:{_TITLES}) )" r"(?:Mc|Mac|O')?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
)
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_SECRET_NAMES = "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key"
_SECRET_PREFIXES = "AKIA|ASIA|AIza|gh[opsur]_|sk-|[sp]k_live_|xox[abprs]-"
_CREDENTIAL_HINT = "PRIVATE KEY|eyJ|[Bb]earer "


class Mention(NamedTuple):
    """The character span, kind and canonical value of a detected entity."""

    start: int
    end: int
    kind: str
    value: str


class _DetectionRule(NamedTuple):
    """A regex rule for detecting an entity.

    ``hint`` prefilters texts, ``pattern`` captures a ``value`` group, and ``canonical`` normalizes
    that value or returns None to reject it.
    """

    kind: str
    hint: str
    pattern: str
    canonical: Callable[[str], str | None]


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"


def normalize_surname(surname: str) -> str:
    """Lowercase a surname and convert Russian feminine endings to the masculine form."""
    return re.sub("(?<=ов|ев|ёв|ин)а$", "", re.sub("ская$", "ский", surname.lower()))


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _normalize_password(text: str) -> str | None:
    """Reject values with no letters or digits, such as ``****``, which are already masked."""
    return text if any(map(str.isalnum, text)) else None


def _normalize_card(text: str) -> str | None:
    """Return the digits of a card number, or None if its prefix or Luhn check digit is invalid.

    Any 16-digit number is accepted, so that mistyped card numbers are still detected.
    """
    digits = _extract_digits(text)
    is_valid = digits[0] in "3456" and luhn_check_digit(digits[:-1]) == digits[-1]
    return digits if len(digits) == 16 or is_valid else None


def _normalize_iban(text: str) -> str | None:
    compact = text.replace(" ", "")
    return (
        compact if iban_check_digits(compact[:2], compact[4:]) == compact[2:4] else None
    )


def _normalize_ipv4(text: str) -> str:
    return ".".join(str(int(octet)) for octet in text.split("."))


def _normalize_ipv6(text: str) -> str | None:
    try:
        address = ipaddress.IPv6Address(text)
    except ValueError:
        return None
    return str(address) if len(re.findall("[^:]+", text)) >= 3 else None


def _normalize_phone(text: str) -> str | None:
    return _extract_digits(text) if 7 <= len(_extract_digits(text)) <= 14 else None


# Earlier rules take precedence when matches overlap. Country codes and key prefixes are excluded
# from the captured value, so they stay in the text.
_RULES = [
    _DetectionRule(
        "secret",
        rf"(?i)(?:{_SECRET_NAMES})[\"']? ?[=:]",
        rf"(?i)(?:{_SECRET_NAMES})[\"']? ?(?:[=:] ?([\"'])(?P<value>[^\s\"']{{4,}})\1"
        r"|(?:=|[=:] ?(?=\S{0,99}[0-9]))(?P<value>[^\s\"']{3,}[^\s\"'.,;)]))",
        _normalize_password,
    ),
    _DetectionRule(
        "secret",
        _CREDENTIAL_HINT,
        r"PRIVATE KEY-----\s++(?P<value>[A-Za-z0-9+/=\s]{15,}[A-Za-z0-9+/=])\s++-----END",
        _normalize_password,
    ),
    _DetectionRule(
        "secret",
        _CREDENTIAL_HINT,
        r"\beyJ(?P<value>[\w-]{8,999}(?:\.[\w-]{8,}+){2})",
        str,
    ),
    _DetectionRule(
        "secret",
        _CREDENTIAL_HINT,
        r"\b[Bb]earer (?=\S{0,99}[0-9])(?P<value>[A-Za-z0-9_.~+/-]{15,}[A-Za-z0-9])",
        str,
    ),
    _DetectionRule(
        "secret",
        "@",
        r"://[^\s/:@]{0,99}:(?P<value>[^\s/@\x00]{1,255})@",
        _normalize_password,
    ),
    _DetectionRule(
        "secret",
        _SECRET_PREFIXES,
        rf"\b(?:{_SECRET_PREFIXES})(?=[\w-]{{0,99}}[A-Z0-9])(?P<value>[A-Za-z0-9_-]{{16,}})",
        str,
    ),
    _DetectionRule(
        "email",
        "@",
        r"(?<!\w)(?P<value>\w[\w.%+-]{0,255}@(?:[\w-]+\.)+\p{L}{2,})",
        str.lower,
    ),
    _DetectionRule(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _normalize_iban,
    ),
    _DetectionRule(
        "ipv4",
        "[0-9]",
        rf"(?<!\w|[0-9]\.)(?P<value>{_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.[0-9])",
        _normalize_ipv4,
    ),
    _DetectionRule(
        "ipv6",
        ":[0-9A-Fa-f]*:",
        r"(?i)(?<![\w:])(?P<value>[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){2,7})(?![\w:])",
        _normalize_ipv6,
    ),
    _DetectionRule(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?P<value>(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4})(?![0-9])",
        _normalize_phone,
    ),
    _DetectionRule(
        "card",
        "[0-9]",
        r"(?<![\w+]|[0-9][.,])(?P<value>[0-9]{13,19}|[0-9]{4}([ -])"
        r"(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))\b",
        _normalize_card,
    ),
    _DetectionRule(
        "phone",
        "[0-9]",
        r"(?<![\w+])\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})"
        r"(?P<value>(?:\([0-9]{1,4}\) ?)?[0-9](?:[ .-]?[0-9]){4,12})(?![0-9])",
        _normalize_phone,
    ),
    _DetectionRule(
        "ssn",
        "[0-9]",
        r"(?<![\w-])(?P<value>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        _extract_digits,
    ),
    _DetectionRule(
        "han_name",
        _HAN_TITLES,
        rf"(?P<value>[{HAN_SURNAMES}]\p{{Han}}{{1,2}}(?:{_HAN_TITLES}))",
        lambda text: text.replace("小姐", "女士"),
    ),
    _DetectionRule(
        "street",
        rf" (?:{_STREET_TYPES})\b",
        rf"(?<!\w|[0-9][.,])(?P<value>[0-9]{{1,5}}(?: [A-Z][a-z]+){{1,3}}) (?:{_STREET_TYPES})\b",
        str,
    ),
]
_NAME_HINT = rf"(?:{_GIVEN_NAME_PATTERN}|{_TITLES}) (?:(?:{_PARTICLES}) )*\p{{Lu}}"
_NAME_PATTERN = (
    rf"\b(?:(?:(?P<title>{_TITLES}) ){{1,3}}|(?P<given>{_GIVEN_NAME_PATTERN}) )"
    rf"(?:(?:(?P<given>{_NAME_WORD})|\p{{Lu}}\.) ){{0,4}}"
    rf"(?:(?:{_PARTICLES}) ){{0,2}}(?P<surname>{_NAME_WORD})\b"
)


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the row index, text and sorted mentions for each text with at least one mention.

    Cheap hint patterns prefilter the whole column in Arrow, so most texts never reach Python.
    """
    hint_masks = {
        hint: pc.match_substring_regex(texts, hint)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
        for hint in {_NAME_HINT, *(rule.hint for rule in _RULES)}
    }
    for row in np.flatnonzero(np.any(list(hint_masks.values()), axis=0)):
        text = masked = texts[row].as_py()
        mentions = []
        for rule in _RULES:
            if hint_masks[rule.hint][row] and (matches := list(_apply(rule, masked))):
                mentions += matches
                masked = replaced(
                    masked, matches, lambda match: "\0" * (match.end - match.start)
                )
        if hint_masks[_NAME_HINT][row]:
            mentions += _find_name_mentions(masked)
        if mentions:
            yield row, text, sorted(mentions)


def replaced(
    text: str, mentions: list[Mention], replacement: Callable[[Mention], str]
) -> str:
    """Replace each mention in ``text`` with ``replacement(mention)``. Mentions must be sorted."""
    parts, offset = [], 0
    for mention in mentions:
        parts += [text[offset : mention.start], replacement(mention)]
        offset = mention.end
    return "".join(parts) + text[offset:]


def _apply(rule: _DetectionRule, text: str) -> Iterator[Mention]:
    for match in regex.finditer(rule.pattern, text):
        if value := rule.canonical(match["value"]):
            yield Mention(*match.span("value"), rule.kind, value)


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Detect names by a title or known given name, then yield every occurrence of their parts.

    A word that ends any detected name is treated as a surname throughout the text, unless it is a
    known given name.
    """
    name_parts = {}
    for match in regex.finditer(_NAME_PATTERN, text):
        for name in (*match.captures("given"), match["surname"]):
            if name in _GENDER_BY_NAME:
                name_parts[normalize_surname(name)] = ("given_name", name)
            elif name == match["surname"]:
                name_parts[normalize_surname(name)] = (
                    "surname",
                    normalize_surname(name),
                )
            else:
                gender = _infer_gender(match.captures("title"), match.captures("given"))
                name_parts.setdefault(
                    normalize_surname(name), (f"{gender}_name", name.lower())
                )
    if name_parts:
        for word in regex.finditer(r"\b(?:O')?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)?", text):
            if entity := name_parts.get(normalize_surname(word[0])):
                yield Mention(*word.span(), *entity)


def _infer_gender(titles: list[str], given_names: list[str]) -> str:
    """Infer gender from a title, falling back to known given names, then the first name's suffix."""
    by_title = (
        gender
        for gender, pattern in _TITLES_BY_GENDER.items()
        if any(regex.fullmatch(pattern, title) for title in titles)
    )
    by_suffix = "female" if given_names[0][-1] in "aeая" else "male"
    return next(
        filter(None, (*by_title, *map(_GENDER_BY_NAME.get, given_names))), by_suffix
    )
