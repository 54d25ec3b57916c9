"""Strict JSON message parsing and typed field extraction."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from kerbflow.functions.calendar import from_epoch_millis, from_iso_text
from kerbflow.functions.scalars import finite_or_null, literal

WHITESPACE = " \t\n\r\f\v"

# JSON integer and number patterns. Possessive quantifiers prevent backtracking.
JSON_INTEGER = r"-?+(?:0|[1-9]\d*+)"
JSON_NUMBER = JSON_INTEGER + r"(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

# Matches extracted values that are blank or may have a JSON type other than string or integer.
_MAYBE_NON_STRING_PATTERN = (
    rf'\A(?:[\[{{"]|(?:true|false|(?!-?\d++\z){JSON_NUMBER}|\s*+)\z)'
)

# Each pattern captures one value that can be used as is: no escapes, padding, exponent or overflow.
_SHORT_INTEGER = r"(?:0|-?+[1-9]\d{0,17}+)"
_OPTIONALLY_QUOTED = r'(?:"(?=[-.\d]++")|(?![-.\d]++"))({})"?+'.format
PLAIN_TEXT = r'"([!#-\[\]-~]{0,256}+)"'
PLAIN_INTEGER = _OPTIONALLY_QUOTED(_SHORT_INTEGER)
PLAIN_NUMBER = _OPTIONALLY_QUOTED(rf"(?:{_SHORT_INTEGER}|-0(?=\.))(?:\.\d{{1,20}}+)?+")

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'corrupt')"
)


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def is_blank(text: str) -> str:
    """Check whether the string is null, empty or only whitespace."""
    return f"coalesce({trim_whitespace(text)} = '', true)"


@dataclass(frozen=True)
class JsonObject:
    """Accessors for the JSON column ``source``, with :meth:`parse` output in the column ``parsed``.

    Typed accessors return null if a field is missing or invalid for the requested type.
    """

    source: str
    parsed: str

    def parse(self, keys: Iterable[str]) -> str:
        """Extract the fields named in ``keys`` in a single pass.

        Spark's parser stops after the first value and ignores trailing content. To detect this,
        the input is wrapped in an array and followed by a sentinel containing its hash. The
        sentinel is the second element only if the input was exactly one JSON value.
        """
        fields = ", ".join([*(f"`{key}`: STRING" for key in keys), "_seal: STRING"])
        sentinel = f"string(hash({self.source}))"
        wrapped = f"""concat('{{"items":[', {self.source}, ',{{"_seal":', {sentinel}, '}}]}}')"""
        return f"from_json({wrapped}, 'items ARRAY<STRUCT<{fields}>>, corrupt STRING', {_STRICT_JSON_OPTIONS})"

    def is_well_formed(self) -> str:
        """Check whether the input was exactly one JSON object with no trailing content."""
        items = f"{self.parsed}.items"
        return (
            f"coalesce({self.parsed}.corrupt IS NULL AND get({items}, 0) IS NOT NULL"
            f" AND get({items}, 1)._seal = string(hash({self.source})), false)"
        )

    def text(self, key: str) -> str:
        """Read a string or integer field as a trimmed, non-empty string.

        Fields are extracted as strings, so ``true`` and ``"true"`` are indistinguishable. Only in
        these rare cases is the field re-parsed as a VARIANT, with the same parser, to get its type.
        """
        field = self._member(key)
        field_type = (
            f"schema_of_variant(from_json({self.source}, '`{key}` VARIANT').`{key}`)"
        )
        is_nonblank_string = f"{field_type} = 'STRING' AND NOT {is_blank(field)}"
        is_valid = f"IF({field} RLIKE r'{_MAYBE_NON_STRING_PATTERN}', {is_nonblank_string}, true)"
        return f"IF({is_valid}, {trim_whitespace(field)}, NULL)"

    def number(self, key: str) -> str:
        """Read a finite double from a JSON number or numeric string."""
        return self._spelt(key, JSON_NUMBER, finite_or_null(self._cast(key, "DOUBLE")))

    def integer(self, key: str) -> str:
        """Read a 64-bit integer from a JSON integer or integer string."""
        return self._spelt(key, JSON_INTEGER, self._cast(key, "BIGINT"))

    def epoch_millis_time(self, key: str) -> str:
        """Read a timestamp from integer epoch milliseconds."""
        return from_epoch_millis(self.integer(key))

    def iso_time(self, key: str) -> str:
        """Read a timestamp from an ISO-8601 string with a time zone."""
        return from_iso_text(self._member(key))

    def _member(self, key: str) -> str:
        return f"get({self.parsed}.items, 0).`{key}`"

    def _cast(self, key: str, sql_type: str) -> str:
        return f"try_cast({self._member(key)} AS {sql_type})"

    def _spelt(self, key: str, pattern: str, value: str) -> str:
        return rf"IF({self._member(key)} RLIKE r'\A\s*+{pattern}\s*+\z', {value}, NULL)"


def extract_flat_json_fields(text: str, value_patterns: Mapping[str, str]) -> str:
    """Extract simple values from a flat JSON object with a regex, which is cheaper than parsing.

    ``value_patterns`` maps each requested key to a pattern such as :data:`PLAIN_TEXT`. The result
    is an array of string values, with empty strings for missing fields, and is valid only if
    :func:`is_plain` is true. As with the JSON parser, duplicate keys resolve to the last value.
    """
    alternatives = [
        f'{key}": ?+{value_pattern}' for key, value_pattern in value_patterns.items()
    ]
    other_key = rf'(?!(?:{"|".join(value_patterns)})")[A-Za-z]\w{{0,63}}+'
    alternatives.append(f'{other_key}": ?+(?:{PLAIN_TEXT}|{PLAIN_NUMBER})')
    field_pattern = rf'"(?:{"|".join(alternatives)})(?:, ?+(?=")|(?=\}}))'
    pattern = rf"\A(?:\{{(?:{field_pattern})++(\}}\z)|(?s:.*+))"
    brace_group = len(value_patterns) + 3
    replacement = '"'.join(
        f"${group}" for group in (*range(1, len(value_patterns) + 1), brace_group)
    )
    return f"""split(regexp_replace({text}, r'{pattern}', '{replacement}'), '"')"""


def is_plain(fields: str) -> str:
    """Check whether :func:`extract_flat_json_fields` matched its entire input, given its result."""
    return f"coalesce(element_at({fields}, -1) = '}}', false)"
