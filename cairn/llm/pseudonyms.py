"""Format-preserving pseudonyms for personal data in texts.

Values are found by pattern and, where their kind has a rule, validated:
check digits of payment cards and account numbers, octets of addresses,
days of the calendar. A valid value is numbered within all values of its
format, and a keyed Feistel network permutes these numbers. The pseudonym
is therefore again a valid value of the same format, equal values get
equal pseudonyms in every document, and different values never collide.
Numbers that fail validation are no personal data and stay.

Texts without any such value come back unchanged; null stays null.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Characters that are permuted as one number, which a hash must cover.
PART_CHARS = 128
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

# Characters that a pseudonym may exchange for others of the same class.
ALPHABETS = [
    "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
]
HEX_LOWER, HEX_UPPER = "0123456789abcdef", "0123456789ABCDEF"


def permute(number: int, size: int, key: bytes, label: str) -> int:
    """A keyed permutation of 0 .. size - 1. The network works on an even
    number of bits; a result beyond ``size`` is permuted again until it
    falls inside, which keeps the mapping one to one."""
    if size < 2:
        return number
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = (1 << half) - 1
    while True:
        left, right = number >> half, number & low
        for turn in range(ROUNDS):
            text = f"{label}/{size}/{turn}/{right}".encode()
            digest = hashlib.blake2b(text, key=key, digest_size=max(16, half // 8 + 1)).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & low)
        number = left << half | right
        if number < size:
            return number


def permute_characters(text: str, key: bytes, label: str, alphabets: list[str] = ALPHABETS) -> str:
    """Exchanges characters within their classes; others keep their place.
    Longer texts are permuted part by part, each under a label that holds
    the parts before it, which keeps the mapping one to one."""
    if len(text) > PART_CHARS:
        parts, before = [], hashlib.blake2b(key=key, digest_size=16)
        for start in range(0, len(text), PART_CHARS):
            part = text[start:start + PART_CHARS]
            parts.append(permute_characters(part, key, f"{label}/{len(text)}/{before.hexdigest()}", alphabets))
            before.update(part.encode())
        return "".join(parts)
    classes = [next((a for a in alphabets if ch in a), "") for ch in text]
    number, size = 0, 1
    for ch, letters in zip(text, classes):
        if letters:
            number, size = number * len(letters) + letters.index(ch), size * len(letters)
    # The layout is part of the label, so formats of one size differ.
    layout = "".join(letters[0] if letters else ch for ch, letters in zip(text, classes))
    number = permute(number, size, key, f"{label}:{layout}")
    out = []
    for ch, letters in zip(reversed(text), reversed(classes)):
        if letters:
            number, at = divmod(number, len(letters))
            ch = letters[at]
        out.append(ch)
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = 0
    for i, ch in enumerate(reversed(digits)):
        d = int(ch) * (2 if i % 2 == 0 else 1)
        total += d - 9 if d > 9 else d
    return str(-total % 10)


def card(value: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", value)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = permute_characters(digits[:-1], key, "card")
    new = iter(body + luhn_digit(body))
    return "".join(next(new) if ch.isdigit() else ch for ch in value)


def account_check(country: str, account: str) -> int:
    """Check number of an international bank account number."""
    return 98 - int("".join(str(int(ch, 36)) for ch in f"{account}{country}00")) % 97


def bank_account(value: str, key: bytes) -> str | None:
    plain = value.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if not 15 <= len(plain) <= 34 or account_check(country, account) != int(check):
        return None
    account = permute_characters(account, key, f"account:{country}")
    new = iter(f"{country}{account_check(country, account):02d}{account}")
    return "".join(ch if ch == " " else next(new) for ch in value)


def network_address(value: str, key: bytes) -> str | None:
    octets = [int(x) for x in value.split(".")]
    if max(octets) > 255:
        return None
    number = permute(int.from_bytes(bytes(octets), "big"), 1 << 32, key, "address")
    return ".".join(map(str, number.to_bytes(4, "big")))


def social_number(value: str, key: bytes) -> str | None:
    area, group, serial = (int(x) for x in value.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    areas = [x for x in range(1, 900) if x != 666]
    number = permute((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, key, "social")
    rest, serial = divmod(number, 9999)
    area, group = divmod(rest, 99)
    return f"{areas[area]:03d}-{group + 1:02d}-{serial + 1:04d}"


def calendar_date(value: str, key: bytes) -> str | None:
    """Year-month-day or day/month/year (also with dots)."""
    parts = re.split(r"([-/.])", value)
    year_first = len(parts[0]) == 4
    year, month, day = (int(parts[i]) for i in ((0, 2, 4) if year_first else (4, 2, 0)))
    try:
        days = date(year, month, day).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= days <= LAST_DAY:
        return None
    new = date.fromordinal(FIRST_DAY + permute(days - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
    fields = [f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}"]
    return parts[1].join(fields if year_first else reversed(fields))


def phone(value: str, key: bytes) -> str | None:
    if not 8 <= sum(ch.isdigit() for ch in value) <= 15:
        return None
    prefix = re.match(r"\+\d{1,3}(?=\D)", value)
    keep = prefix.end() if prefix else 0
    return value[:keep] + permute_characters(value[keep:], key, "phone")


def email(value: str, key: bytes) -> str | None:
    name, _, host = value.rpartition("@")
    return f"{permute_characters(name, key, f'mail:{host.lower()}')}@{host}"


def access_token(value: str, key: bytes) -> str | None:
    for alphabet in (HEX_LOWER, HEX_UPPER):
        if set(value) <= set(alphabet):
            return permute_characters(value, key, "token", [alphabet])
    return permute_characters(value, key, "token")


# How access keys and tokens of known services begin.
KEY_PREFIX, TOKEN_PREFIX = r"(?:AKIA|ASIA)", r"(?:sk|pk|ghp|gho|xoxb)[-_]"

# Kinds in order: where two match at one place, the first counts.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "email": (r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+", email),
    "token": (r"(?<![\w-])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|" + KEY_PREFIX + r"[0-9A-Z]{16}|" + TOKEN_PREFIX + r"[\w-]{16,})(?![\w-])", access_token),
    "bank_account": (r"\b[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b", bank_account),
    "date": (r"(?<![\w/.-])(?:\d{4}([-/.])\d\d\1\d\d|\d\d([-/.])\d\d\2\d{4})(?![\w/-]|\.\d)", calendar_date),
    "social_number": (r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])", social_number),
    "address": (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", network_address),
    "card": (r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])", card),
    "phone": (r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)", phone),
}
PATTERNS = [(kind, re.compile(pattern), change) for kind, (pattern, change) in KINDS.items()]
# Every value of every kind has one of these.
MAY_HOLD_VALUE = re.compile(rf"@|\d[ .()/-]?\d|[0-9a-fA-F]{{16}}|{KEY_PREFIX}|{TOKEN_PREFIX}")


def pseudonymise(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with every value replaced, and how many of each kind."""
    found: dict[str, int] = {}
    if not MAY_HOLD_VALUE.search(text):
        return text, found
    spans: list[tuple[int, int, str]] = []
    for kind, pattern, change in PATTERNS:
        for m in pattern.finditer(text):
            if any(m.start() < end and start < m.end() for start, end, _ in spans):
                continue
            new = change(m[0], key)
            if new is not None:
                spans.append((m.start(), m.end(), new))
                found[kind] = found.get(kind, 0) + 1
    out, at = [], 0
    for start, end, new in sorted(spans):
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]]), found


def pseudonyms(text: str | Column, key: bytes) -> Column:
    """A struct of the pseudonymised ``text``, ``n_replaced`` and
    ``kinds``, the kinds of values found in it, in order of name."""

    def replace(texts: pa.Array) -> pa.Array:
        done = [(None, {}) if t is None else pseudonymise(t, key) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([t for t, _ in done], pa.string()), pa.array([sum(f.values()) for _, f in done], pa.int64()),
             pa.array([sorted(f) for _, f in done], pa.list_(pa.string()))],
            names=["text", "n_replaced", "kinds"],
        )

    return F.arrow_udf(replace, "text string, n_replaced long, kinds array<string>")(text)


def pseudonymise_documents(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, the text with pseudonyms, ``n_replaced`` and
    ``kinds``. The same key gives the same pseudonyms in every run."""
    return docs.select(F.col(id_col), pseudonyms(F.col(text_col), key).alias("p")).select(id_col, "p.text", "p.n_replaced", "p.kinds")
