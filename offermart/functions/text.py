"""Normalization and tokenization of titles and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish and Portuguese accented letters, and the ASCII equivalents that sellers type instead.
_ACCENTED = "áàâãçéêíñóôõúü"
_UNACCENTED = "aaaaceeinooouu"


def words(text_col: str) -> Column:
    """Tokenize text into distinct case-folded words, in order, without accents or punctuation.

    Hyphens are removed, so 'QX-7' and 'qx7' give the same token. Null text gives an empty array.
    """
    # The round trip through uppercase also unifies lowercase variants, such as 'ß' and 'ss'.
    normalized = F.translate(
        F.lower(F.upper(F.lower(text_col))), f"{_ACCENTED}-", _UNACCENTED
    )
    tokens = F.regexp_extract_all(
        F.coalesce(normalized, F.lit("")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.array_distinct(tokens)
