"""Keyed, format-preserving pseudonymisation of personally identifiable information (PII).

A value is replaced only if it passes validation for its PII type, and its pseudonym passes too.
Each type is mapped by a permutation, so equal values stay equal across all documents regardless of
punctuation, and distinct values stay distinct. No shuffle or lookup table is needed.
"""

from __future__ import annotations

import logging
import re
from collections import Counter
from datetime import date, timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from kerbflow.llm.blocks import with_block_columns
from kerbflow.llm.feistel import FeistelCipher

log = logging.getLogger(__name__)

# Spark redacts config entries with "secret" in their name from its logs.
KEY_SETTING = "spark.kerbflow.pseudonyms.secret"
_INSECURE_DEFAULT_KEY = "a public key for trial runs"

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

# Valid IPv4 octet values by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# IBAN lengths for countries where IBANs are common. Other IBANs are detected only without spaces.
_IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "IE": 22,
    "IT": 27,
    "LU": 20,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "SE": 24,
}

# Long secrets are encrypted in chunks of this size because the cost is quadratic in the length.
_SECRET_CHUNK_CHARS = 256


def pseudonymise(docs: DataFrame, key: bytes, with_counts: bool = True) -> DataFrame:
    """Pseudonymise PII in ``text``, optionally adding the counts ``n_replaced`` and ``replaced``.

    ``replaced`` counts by PII type: email addresses, secrets, IBANs, payment cards, US social
    security numbers, IPv4 addresses, dates and phone numbers. Text length and all other content
    are preserved. Null and empty texts are unchanged. Only ``text`` is read, so duplicate rows get
    identical results. Anyone with the ``key`` can reverse the replacement.
    """
    transform = partial(_pseudonymise_block, cipher=FeistelCipher(key))
    if not with_counts:
        return with_block_columns(
            docs, "text STRING", lambda block: transform(block)[:1]
        )
    counts_schema = (
        "n_replaced BIGINT, replaced ARRAY<STRUCT<kind: STRING, count: INT>>"
    )
    return with_block_columns(docs, f"text STRING, {counts_schema}", transform)


def get_session_key(spark: SparkSession) -> bytes:
    """Return the key from the session config, or warn and fall back to an insecure default."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning("%s is not set, so anyone can undo these pseudonyms", KEY_SETTING)
    return (key or _INSECURE_DEFAULT_KEY).encode()


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    reversed_digits = enumerate(map(int, reversed(digits)))
    return (
        sum(sum(divmod(digit << index % 2, 10)) for index, digit in reversed_digits)
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces, which is 1 for valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_preserving_format(
    value: str, replacement: str, pattern: str = "[0-9]"
) -> str:
    """Replace the characters matching ``pattern`` in order, preserving punctuation."""
    replacement_chars = iter(replacement)
    return re.sub(pattern, lambda _: next(replacement_chars), value)


def _pseudonymise_email(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymise an email address, preserving the top-level domain and letter case."""
    name, _, tld = value.rpartition(".")
    encrypted = cipher.characters(
        name.encode().lower().decode(), f"email.{tld.lower()}"
    )
    pairs = zip(name, encrypted, strict=True)
    cased = "".join(new.upper() if old.isupper() else new for old, new in pairs)
    return f"{cased}.{tld}"


def _pseudonymise_secret(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymise a secret, preserving the prefix or label that identifies it as one."""
    prefix = re.match(r"""A[KS]IA|gh[opsu]_|\w+["']? ?[=:] ?["']?""", value)[0]
    chunks, tweak = [prefix], "secret"
    for start in range(len(prefix), len(value), _SECRET_CHUNK_CHARS):
        chunks.append(
            cipher.characters(value[start : start + _SECRET_CHUNK_CHARS], tweak)
        )
        tweak = f"secret.{chunks[-1]}"
    return "".join(chunks)


def _pseudonymise_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a valid IBAN, preserving the country code."""
    iban = value.replace(" ", "")
    if iban_remainder(iban) != 1 or not "02" <= iban[2:4] <= "98":
        return None
    country = iban[:2]
    account = cipher.characters(iban[4:], f"iban.{country}")
    check_digits = 98 - iban_remainder(f"{country}00{account}")
    return _replace_preserving_format(
        value, f"{country}{check_digits:02}{account}", "[^ ]"
    )


def _pseudonymise_card(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a valid card number, preserving the first digit (the card network)."""
    digits = _extract_digits(value)
    if luhn_remainder(digits):
        return None
    payload = digits[0] + cipher.characters(digits[1:-1], f"card.{digits[0]}")
    return _replace_preserving_format(
        value, f"{payload}{-luhn_remainder(payload + '0') % 10}"
    )


def _is_valid_ssn(number: str) -> bool:
    return not re.match("000|666|9|...-00|...-..-0000", number)


def _pseudonymise_ssn(value: str, cipher: FeistelCipher) -> str | None:
    return (
        cipher.characters(value, "ssn", _is_valid_ssn) if _is_valid_ssn(value) else None
    )


def _pseudonymise_ip_address(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a valid IPv4 address, preserving the digit count of each octet."""
    octets = value.split(".")
    domains = [_OCTET_RANGES[len(octet)] for octet in octets]
    number, domain_size = 0, 1
    for octet, domain in zip(map(int, octets), domains, strict=True):
        if octet not in domain:
            return None
        number = number * len(domain) + domain.index(octet)
        domain_size = domain_size * len(domain)
    number = cipher.number(number, domain_size, "ip")
    encrypted_octets = []
    for domain in reversed(domains):
        number, index = divmod(number, len(domain))
        encrypted_octets.append(str(domain[index]))
    return ".".join(reversed(encrypted_octets))


def _pseudonymise_date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a date formatted as Y-m-d, d.m.Y or m/d/Y (falling back to d/m/Y)."""
    fields = re.split("[^0-9]", value)
    field_orders = (
        ["Ymd"] if len(fields[0]) == 4 else ["mdY", "dmY"] if "/" in value else ["dmY"]
    )
    for order in field_orders:
        try:
            parsed = date(*(int(fields[order.index(part)]) for part in "Ymd"))
        except ValueError:
            continue
        if FIRST_DATE <= parsed <= LAST_DATE:
            days = cipher.number(
                (parsed - FIRST_DATE).days, (LAST_DATE - FIRST_DATE).days + 1, "date"
            )
            return _replace_preserving_format(
                value, (FIRST_DATE + timedelta(days)).strftime("%" + "%".join(order))
            )
    return None


def _pseudonymise_phone(value: str, cipher: FeistelCipher) -> str:
    """Pseudonymise a phone number, preserving any world zone and, in most zones, the country."""
    digits = _extract_digits(value)
    prefix_len = (
        (1 if digits[0] in "17" else 2) if value[0] == "+" else len(digits) - 10
    )
    return _replace_preserving_format(
        value, digits[:prefix_len] + cipher.characters(digits[prefix_len:], "phone")
    )


def _grouped_iban_pattern(country: str, length: int) -> str:
    num_groups, remainder = divmod(length - 4, 4)
    last_group = f" [0-9A-Z]{{{remainder}}}" if remainder else ""
    return f"{country}[0-9]{{2}}(?: [0-9A-Z]{{4}}){{{num_groups}}}{last_group}"


_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api_?key)["']? ?[=:] ?["']?"""

# Regex and replacement function for each PII type. If several match, they are tried in this order.
_PII_TYPES = {
    "email": (
        r"[\w%+-][\w.%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    "secret": (
        r"A[KS]IA[0-9A-Z]{16}|gh[opsu]_[0-9A-Za-z]{36}"
        f"|{_SECRET_LABEL}(?=[A-Za-z_+/-]*[0-9])[0-9A-Za-z_+/-]{{8,}}",
        _pseudonymise_secret,
    ),
    "iban": (
        "(?=[A-Z]{2}[0-9]{2})(?:[0-9A-Z]{15,34}|"
        + "|".join(_grouped_iban_pattern(*entry) for entry in _IBAN_LENGTHS.items())
        + ")",
        _pseudonymise_iban,
    ),
    "card": (
        r"(?<![0-9]\.)[0-9]{4}"
        "(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})",
        _pseudonymise_card,
    ),
    "ssn": ("[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymise_ssn),
    "ip_address": (
        r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])",
        _pseudonymise_ip_address,
    ),
    "date": (
        r"[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}|[0-9]{2}(?:/[0-9]{2}/|\.[0-9]{2}\.)[0-9]{4}",
        _pseudonymise_date,
    ),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+1(?:[ .-]?[0-9]){10}|\+[2-9](?:[ .-]?\(?[0-9]\)?){7,13}(?<=[0-9])",
        _pseudonymise_phone,
    ),
}

_BEFORE = "(?<![0-9A-Za-z])"
_AFTER = "(?:(?![0-9A-Za-z])|(?=T[0-9]{2}:))"
_PII_PATTERNS = {
    pii_type: re.compile(f"(?:{pattern}){_AFTER}")
    for pii_type, (pattern, _) in _PII_TYPES.items()
}
_PII_ALTERNATION = "|".join(pattern for pattern, _ in _PII_TYPES.values())
_ANY_PII_PATTERN = re.compile(
    f"{_BEFORE}(?:{_SECRET_LABEL}|(?:{_PII_ALTERNATION}){_AFTER})"
)

# Only text near a prefilter match is scanned. Every PII value contains one and is shorter than the
# scan margin, except secrets, which are located by label and then matched against the full text.
_PII_PREFILTER = re.compile("[0-9@=:]|A[KS]IA|gh[opsu]_")
_SCAN_MARGIN_CHARS = 640


def _pseudonymise_block(block: pa.RecordBatch, cipher: FeistelCipher) -> tuple:
    texts = block["text"].cast(pa.large_binary())
    is_candidate = pc.match_substring_regex(texts, _PII_PREFILTER.pattern).fill_null(
        False
    )
    replacements = []
    counts = [[] for _ in range(len(block))]
    for row in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)):
        text, type_counts = pseudonymise_text(
            texts[row].as_py().decode(errors="surrogateescape"), cipher
        )
        replacements.append(text.encode(errors="surrogateescape"))
        counts[row] = sorted(type_counts.items())
    texts = pc.replace_with_mask(
        texts, is_candidate, pa.array(replacements, pa.large_binary())
    )
    totals = [sum(count for _, count in row_counts) for row_counts in counts]
    return texts.view(pa.large_string()), totals, counts


def pseudonymise_text(text: str, cipher: FeistelCipher) -> tuple[str, Counter]:
    """Return the pseudonymised text and the number of replacements per PII type."""
    chunks = []
    type_counts = Counter()
    last_end = 0
    position = 0
    while prefilter_match := _PII_PREFILTER.search(text, position):
        start = max(position, prefilter_match.start() - _SCAN_MARGIN_CHARS)
        candidate = _ANY_PII_PATTERN.search(text, start, start + 3 * _SCAN_MARGIN_CHARS)
        if not candidate or candidate.start() > start + 2 * _SCAN_MARGIN_CHARS:
            position = start + 2 * _SCAN_MARGIN_CHARS
            continue
        position = candidate.start() + 1
        for pii_type, (_, pseudonymise_value) in _PII_TYPES.items():
            match = _PII_PATTERNS[pii_type].match(text, candidate.start())
            if match and (pseudonym := pseudonymise_value(match[0], cipher)):
                chunks += [text[last_end : match.start()], pseudonym]
                last_end = position = match.end()
                type_counts[pii_type] += 1
                break
    return "".join([*chunks, text[last_end:]]), type_counts
