"""Normalize user-entered text and build match keys for contacts."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanmill.functions.columns import ColumnOrName, as_column

MIN_PHONE_DIGITS = 7

# The block size of SHA-256, and HMAC's inner and outer padding (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


def trim_to_null(text: ColumnOrName, placeholders: Sequence[str] = ()) -> Column:
    """Trim spaces, returning null if the result is empty or a placeholder (case-insensitive)."""
    trimmed = F.trim(text)
    is_missing = trimmed == ""
    if placeholders:
        is_short = F.length(trimmed) <= max(map(len, placeholders))
        is_missing |= is_short & F.upper(trimmed).isin(
            [placeholder.upper() for placeholder in placeholders]
        )
    return F.when(~is_missing, trimmed)


def strip_space(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s++|\s(?<!\s\s)\s*+\z", "")


def squeeze_space(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s{2,}+|[\s&&[^ ]]", " "))


def email_key(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address, or return null if it has no ``@``."""
    return F.when(as_column(email).contains("@"), F.lower(F.trim(email)))


def phone_key(phone: ColumnOrName) -> Column:
    """Return a phone number's digits, or null if there are fewer than ``MIN_PHONE_DIGITS``."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def name_words(name: ColumnOrName) -> Column:
    """Tokenize a name into lowercase words, dropping punctuation, symbols and combining marks."""
    normalized = F.regexp_replace(F.lower(name), r"\p{M}+", "")
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def pseudonymize(value: ColumnOrName, secret: str) -> Column:
    """Return the hex HMAC-SHA-256 of a value cast to string. Re-identification needs the secret.

    Spark query plans and event logs expose the padded secret, so treat them as equally sensitive.
    """
    key = secret.encode()
    if len(key) > _HMAC_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_HMAC_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in _HMAC_PADS
    )
    message = as_column(value).cast("string").cast("binary")
    return F.sha2(
        F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
    )
