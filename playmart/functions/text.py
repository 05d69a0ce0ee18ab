"""Text truncation by byte length, and normalisation for lenient matching."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lower,
    octet_length,
    regexp_replace,
    trim,
    udf,
    when,
)


def truncate_utf8(column: str, max_bytes: int | str) -> Column:
    """Truncate the named column to at most ``max_bytes`` UTF-8 bytes without splitting a character.

    ``max_bytes`` is an integer or a column name. Of the characters that begin within the first
    ``max_bytes + 1`` bytes, all but the last also end within ``max_bytes``.
    """
    prefix_length = f"length(CAST(substring(CAST(`{column}` AS binary), 1, {max_bytes} + 1) AS string))"
    # With the IF inside substr, Spark sees that only null input gives null, and pushes null filters down to the scan.
    return expr(
        f"substr(`{column}`, 1, IF(octet_length(`{column}`) > {max_bytes}, {prefix_length} - 1, {max_bytes}))"
    )


def normalize_text(text: Column | str) -> Column:
    """Convert text to Unicode NFC and lower case, trim surrounding spaces and collapse repeated ones.

    Spark has no Unicode normalisation, so non-ASCII text goes through a Python UDF. Apply this to distinct values.
    """
    text = col(text) if isinstance(text, str) else text

    @udf("string", useArrow=True)
    def normalize_unicode(value):
        if value is None:
            return None
        words = unicodedata.normalize("NFC", value).lower().split(" ")
        return " ".join(word for word in words if word)

    is_ascii = octet_length(text) == length(text)
    # Mark the UDF nondeterministic so that the optimizer does not copy it into filters inferred from joins.
    normalized_non_ascii = normalize_unicode.asNondeterministic()(when(~is_ascii, text))
    return when(is_ascii, trim(regexp_replace(lower(text), " +", " "))).otherwise(
        normalized_non_ascii
    )
