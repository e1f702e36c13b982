"""Sanitise and truncate free text to fit a single extract line and the warehouse column width."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    replace,
    rlike,
    substring,
    try_validate_utf8,
    when,
)

# Line feed, tab, carriage return and vertical tab. Form feeds and Unicode separators are preserved as data.
SCRUBBED_CHARACTERS = "\n\t\r\v"

MAX_CHARACTER_BYTES = 4


def scrub(text: Column) -> Column:
    """Replace each LF, TAB, CR and VT with a space, without trimming or collapsing whitespace."""
    space = lit(" ")
    for character in SCRUBBED_CHARACTERS:
        # ``replace`` operates on bytes, whereas ``translate`` and regex functions decode every value first.
        text = replace(text, lit(character), space)
    return text


def needs_scrub(text: Column) -> Column:
    """Check whether ``scrub`` would change the value."""
    return rlike(text, lit(f"[{SCRUBBED_CHARACTERS}]"))


def truncate_to_bytes(text: Column, max_bytes: int | None) -> Column:
    """Truncate to at most ``max_bytes`` UTF-8 bytes on a character boundary. ``None`` disables truncation."""
    if max_bytes is None:
        return text
    raw_bytes = text.cast("binary")
    prefix_lengths = range(max_bytes, max(max_bytes - MAX_CHARACTER_BYTES, -1), -1)
    prefixes = [
        substring(raw_bytes, 1, length).cast("string") for length in prefix_lengths
    ]
    # If the input is already invalid UTF-8 and none of these prefixes is valid, truncate at the byte limit.
    longest_valid_prefix = coalesce(*map(try_validate_utf8, prefixes), prefixes[0])
    return when(octet_length(text) > max_bytes, longest_valid_prefix).otherwise(text)


def clean(text: Column, max_bytes: int | None = None) -> Column:
    """Truncate and scrub text. Scrubbing preserves byte length, so truncating first is equivalent and cheaper."""
    return scrub(truncate_to_bytes(text, max_bytes))
