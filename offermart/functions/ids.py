"""Conversions between numeric product IDs and product codes (site prefix plus ID)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SITE_PREFIX_LENGTH = 3


def product_code(site_col: str, product_id: Column) -> Column:
    """Build a product code, such as 'MLA6001234', from the trimmed site and the product ID."""
    return F.concat(F.trim(site_col), product_id.cast("string"))


def parse_product_id(code_col: str) -> Column:
    """Parse the ID after the three-letter site prefix. Return null unless it is 1 to 18 digits."""
    suffix = F.substr(code_col, F.lit(_SITE_PREFIX_LENGTH + 1))
    return F.when(suffix.rlike(r"\A[0-9]{1,18}\z"), suffix.try_cast("bigint"))


def parse_product_id_for_site(code_col: str, site_col: str) -> Column:
    """Parse the ID from a product code. Return null unless site and ID rebuild the exact code."""
    product_id = F.substr(code_col, F.length(F.trim(site_col)) + 1).try_cast("bigint")
    return F.when(product_code(site_col, product_id) == F.col(code_col), product_id)
