"""Generate format-preserving surrogate values for entities from a keyed digest.

A surrogate is derived from the entity's digest and its ``shape``, which reveals no more than the
surrogate itself. This allows collision checks without shuffling PII or writing it to disk.
"""

import hmac
import ipaddress
import random
import re
import string

import regex

from tallymark.llm.entities import (
    GIVEN_NAMES,
    HAN_SURNAMES,
    normalize_surname,
    iban_check_digits,
    luhn_check_digit,
)

# Characters are replaced within their alphabet. Shapes denote an alphabet by its first character.
_CYRILLIC = "абвгдежзиклмнопрстуфхцчшэюя"
_GREEK = "αβγδεζηθικλμνξοπρτυφχψω"
_HAN = "安晨春东海华嘉佳静乐明宁平青文晓欣新宇雨云子"
_ALPHABETS = [
    (r"\p{N}", string.digits),
    (r"\p{Han}", _HAN),
    (r"[\p{Cyrillic}&&\p{Lu}]", _CYRILLIC.upper()),
    (r"[\p{Cyrillic}&&\p{L}]", _CYRILLIC),
    (r"[\p{Greek}&&\p{Lu}]", _GREEK.upper()),
    (r"[\p{Greek}&&\p{L}]", _GREEK),
    (r"\p{Lu}", string.ascii_uppercase),
    (r"\p{L}", string.ascii_lowercase),
]
_CHAR_CLASS_PATTERN = regex.compile(
    "|".join(f"({pattern})" for pattern, _ in _ALPHABETS), regex.VERSION1
)
_ALPHABET_BY_CLASS = {alphabet[0]: alphabet for _, alphabet in _ALPHABETS} | {
    "f": "0123456789abcdef",
    "F": "0123456789ABCDEF",
}
# Consonants, vowels and suffixes for synthetic names, keyed by the first letter of each script.
_CONSONANTS_AND_VOWELS = {
    "a": ("bdfghklmnprstvw", "aeiou"),
    _CYRILLIC[0]: ("бвгдзклмнпрст", "аеиоу"),
}
_NAME_SUFFIXES = {
    "a": {
        "surname": ("ford", "ley", "man", "ner", "rez", "son", "ton"),
        "female_name": ("bella", "dora", "lina", "mira"),
        "male_name": ("bert", "mund", "rico", "vin"),
    },
    _CYRILLIC[0]: {
        "surname": ("ков", "лев", "мин", "нов", "рин", "тов"),
        "female_name": ("лана", "мила", "слава"),
        "male_name": ("дим", "мир", "слав"),
    },
}
# Characters for Chinese given names, keyed by male and female honorific.
_HAN_GIVEN = {"先生": "伟强军勇涛刚磊斌鹏辉峰杰", "女士": "芳娜丽娟敏燕玲婷霞莉秀梅"}

# After this many collisions, assume the value space is nearly exhausted and add a character.
_ATTEMPTS_PER_LENGTH = 6


def digest(key: bytes, kind: str, value: str) -> bytes:
    """Return a 128-bit HMAC that identifies an entity and cannot be computed without the key."""
    return hmac.digest(key, f"{kind}:{value}".encode(), "sha256")[:16]


def value_shape(kind: str, value: str) -> str:
    """Mask each character with its character class, except for parts the surrogate preserves."""
    if kind == "email":
        prefix, _, tld = value.rpartition(".")
        return f"{_to_char_classes(prefix)}.{tld}"
    if kind == "han_name":
        return _to_char_classes(value[:-2]) + value[-2:]
    if (
        kind == "ipv6"
        or kind == "secret"
        and re.fullmatch("[0-9a-f]{12,}|[0-9A-F]{12,}", value)
    ):
        return re.sub("[^:]", "F" if value.isupper() else "f", value)
    prefix_length = {"card": 1, "iban": 2}.get(kind, 0)
    return value[:prefix_length] + _to_char_classes(value[prefix_length:])


def generate_surrogate(
    kind: str, shape: str, entity_digest: bytes, attempt: int
) -> str:
    """Generate a surrogate in canonical form. Each ``attempt`` gives an independent value."""
    rng = random.Random(entity_digest + attempt.to_bytes(4, "big"))
    extra_length = attempt // _ATTEMPTS_PER_LENGTH

    def choose(options):
        return options[int(rng.random() * len(options))]

    def fill_pattern(pattern: str) -> str:
        return "".join(choose(_ALPHABET_BY_CLASS.get(char, char)) for char in pattern)

    def generate_name(script: str, name_kind: str) -> str:
        consonants, vowels = _CONSONANTS_AND_VOWELS[script]
        syllables = (
            choose(consonants) + choose(vowels) for _ in range(2 + extra_length)
        )
        return "".join(syllables) + choose(_NAME_SUFFIXES[script][name_kind])

    match kind:
        case "card":
            digits = shape[0] + fill_pattern(shape[2:] + "0" * extra_length)
            return digits + luhn_check_digit(digits)
        case "iban":
            account = fill_pattern(shape[4:] + "0" * extra_length)
            return shape[:2] + iban_check_digits(shape[:2], account) + account
        case "phone" | "ssn":
            return choose("2345678") + fill_pattern(shape[1:] + "0" * extra_length)
        case "ipv4":
            range_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
            octet_ranges = (
                range(256) if extra_length else range_by_length[len(part)]
                for part in shape.split(".")
            )
            return ".".join(str(choose(options)) for options in octet_ranges)
        case "ipv6":
            return str(
                ipaddress.IPv6Address(
                    fill_pattern(":".join(["ffff"] * 8) if extra_length else shape)
                )
            )
        case "han_name":
            given_shape = shape[1:-2] + _HAN[0] * extra_length
            title = shape[-2:]
            return (
                choose(HAN_SURNAMES)
                + "".join(choose(_HAN_GIVEN[title]) for _ in given_shape)
                + title
            )
        case "surname" | "female_name" | "male_name" if (
            shape[0] in _CONSONANTS_AND_VOWELS
        ):
            return generate_name(shape[0], kind)
        case "street":
            number, *words = shape.split()
            street = (generate_name("a", "surname").capitalize() for _ in words)
            return " ".join([choose("123456789") + fill_pattern(number[1:]), *street])
        case _:
            return fill_pattern("a" * extra_length + shape)


def build_given_name_mapping(key: bytes) -> dict[str, str]:
    """Map each given name to the next in a keyed cycle of names of the same script and gender."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(names, key=lambda name: digest(key, "given_name", name))
        mapping |= zip(cycle, cycle[1:] + cycle[:1])
    return mapping


def match_original_format(kind: str, value: str, original: str) -> str:
    """Apply the case, separators and grammatical gender of ``original`` to a canonical value."""
    if kind in ("card", "iban", "phone", "ssn"):
        chars = iter(value)
        return re.sub("[0-9A-Z]", lambda _: next(chars), original) + "".join(chars)
    if kind == "han_name":
        return value[:-2] + original[-2:]
    if kind in ("given_name", "female_name", "male_name", "surname"):
        is_feminine = (
            kind == "surname" and normalize_surname(original) != original.lower()
        )
        name = f"{value}а" if is_feminine else value
        return name.upper() if original.isupper() else name.capitalize()
    if kind == "email":
        return "".join(
            new.upper() if old.isupper() else new
            for new, old in zip(value, original.rjust(len(value)))
        )
    return value.upper() if kind == "ipv6" and original.isupper() else value


def _to_char_classes(text: str) -> str:
    return _CHAR_CLASS_PATTERN.sub(
        lambda match: _ALPHABETS[match.lastindex - 1][1][0], text
    )
