"""Deterministic surrogate keys.

Every warehouse key is a name-based version 5 UUID (RFC 4122 section 4.3): the SHA-1 of the
namespace's 16 bytes followed by the UTF-8 bytes of the name, with the version nibble set to 5
and the variant bits to 10. The expression below uses only Spark built-ins and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace digit of each key: the namespace UUID is this hex digit repeated 32 times.
NAMESPACE_DIGITS = {
    "org_sk": "0",
    "org_base_sk": "1",
    "org_activity_sk": "2",
    "org_cat_sk": "3",
    "org_geo_sk": "4",
    "org_fin_sk": "5",
    "org_empl_sk": "6",
    "geo_sk": "9",
}

# Text written for a NULL location part before it enters the location key.
NULL_PART = "__null__"


def uuid5(namespace_digit: str, *parts: Column) -> Column:
    """UUIDv5 of the concatenated parts; NULL when any part is NULL (no separator is added)."""
    namespace = F.unhex(F.lit(namespace_digit * 32))
    name = F.concat(*parts) if len(parts) > 1 else parts[0]
    digest = F.sha1(F.concat(namespace, F.encode(name, "UTF-8")))
    # the text needs the digest several times: as a lambda's argument it is worked out once, also where
    # a key's name holds another key
    return F.transform(F.array(digest), _uuid_text)[0]


def _uuid_text(digest: Column) -> Column:
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-5"),
        F.substring(digest, 14, 3),
        F.lit("-"),
        variant,
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )


def surrogate_key(key_name: str, *parts: Column) -> Column:
    """The named warehouse key (see NAMESPACE_DIGITS) over the given parts."""
    return uuid5(NAMESPACE_DIGITS[key_name], *parts)


def key_bytes(key: Column) -> Column:
    """A key's 16 bytes, less than half of its text, for shuffles."""
    return F.unhex(F.translate(key, "-", ""))


def key_text(packed: Column) -> Column:
    """The key that `key_bytes` packed."""
    return F.regexp_replace(F.lower(F.hex(packed)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def date_text(col: Column) -> Column:
    """A date as yyyy-MM-dd, the form dates take inside key names."""
    return F.date_format(col, "yyyy-MM-dd")
