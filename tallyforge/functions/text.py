"""Expressions for tokenizing text and filtering tokens."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII letters, digits and underscores. Any other character is a delimiter, including accented letters.
ASCII_WORD = r"\w+"


def tokenize(text: Column | str, pattern: str = ASCII_WORD) -> Column:
    """Return all matches of ``pattern`` in lowercase, preserving order and duplicates. Null gives an empty array.

    Lowercasing happens after matching because some non-ASCII characters, such as the kelvin sign, lowercase to ASCII.
    """
    return F.transform(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0), F.lower
    )


def is_in_sql(token: str, words: Collection[str]) -> str:
    """Build a SQL predicate that checks whether ``token`` is in ``words``."""
    # Hex literals need no escaping, and Spark optimizes the IN list into a hash set.
    literals = ", ".join(f"string(X'{word.encode().hex()}')" for word in sorted(words))
    return f"{token} IN ({literals})" if words else "false"


def keep_words(tokens: str, words: Collection[str]) -> Column:
    """Filter the array column ``tokens`` to the elements in ``words``, preserving order and duplicates."""
    return F.expr(f"filter(`{tokens}`, token -> {is_in_sql('token', words)})")


def remove_words(tokens: str, words: Collection[str]) -> Column:
    """Remove ``words`` from the array column ``tokens``. Unlike ``array_except``, this preserves duplicates."""
    return F.expr(f"filter(`{tokens}`, token -> NOT {is_in_sql('token', words)})")
