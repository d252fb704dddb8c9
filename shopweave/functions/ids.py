"""Validate, repair and parse message, session and client IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The mailer exports IDs grouped 19-13. These patterns match and reformat them as 8-4-4-4-12.
_MALFORMED_UUID = r"(\w{8})(\w{4})(\w{4})(\w{3})-(\w)(\w{12})"
_UUID_REPLACEMENT = "$1-$2-$3-$4$5-$6"

_UUID = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_LOWER_CASE_UUID = r"\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"

# Position of the user ID within the decimal representation of a client ID.
_USER_DIGITS_START = 10
_USER_DIGITS_LENGTH = 9


def repair_message_id(message_id: Column | str) -> Column:
    """Reformat every substring grouped 19-13 as a UUID, leaving all other text unchanged."""
    return F.regexp_replace(message_id, _MALFORMED_UUID, _UUID_REPLACEMENT)


def is_uuid(text: Column | str) -> Column:
    """Check whether the entire string is a hyphenated UUID, ignoring case."""
    return F.regexp_like(text, F.lit(_UUID))


def pack_id(text: Column) -> Column:
    """Encode an ID as a collision-free binary key, halving the size of lowercase UUIDs."""
    uuid_bytes = F.concat(F.lit(b"u"), F.unhex(F.replace(text, F.lit("-"))))
    text_bytes = F.concat(F.lit(b"t"), text.cast("binary"))
    return F.when(text.rlike(_LOWER_CASE_UUID), uuid_bytes).otherwise(text_bytes)


def extract_user_id(client_id_col: str = "client_id") -> Column:
    """Return the user ID embedded in a client ID, or null if the client ID is too short."""
    digits = F.substring(
        F.col(client_id_col).cast("string"), _USER_DIGITS_START, _USER_DIGITS_LENGTH
    )
    return F.nullif(digits, F.lit("")).cast("bigint")
