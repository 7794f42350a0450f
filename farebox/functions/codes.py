"""Code tables for the coded trip fields and a generic decoder.

The labels are data: they must match the published silver layer exactly,
including the trailing spaces that three of them carry.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# VendorID -> vendor label; any other code (or NULL) is "Unknown".
VENDOR_LABELS: dict[int, str] = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    3: "Myle Technologies Inc ",
    7: "Helix",
}
VENDOR_DEFAULT = "Unknown"

# RatecodeID -> rate type label; any other code (or NULL) is "Unknown".
RATE_TYPE_LABELS: dict[int, str] = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
RATE_TYPE_DEFAULT = "Unknown"

# payment_type code -> label; any other code (or NULL) becomes the text "NULL".
PAYMENT_TYPE_LABELS: dict[int, str] = {
    0: "Flex Fare trip",
    1: "Credit card ",
    2: "Cash ",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_TYPE_DEFAULT = "NULL"


def decode(code: Column | str, mapping: Mapping[int, str], default: str) -> Column:
    """CASE WHEN chain from a code table; NULL and unlisted codes take ``default``.

    A CASE expression stays inside whole-stage code generation, unlike a
    Python lookup.
    """
    col = F.col(code) if isinstance(code, str) else code
    expr = None
    for key, label in mapping.items():
        expr = (F.when(col == key, F.lit(label)) if expr is None
                else expr.when(col == key, F.lit(label)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
