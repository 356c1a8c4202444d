"""Rules for a retailer item's UPC and stock status."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, lpad, when

UPC_LENGTH = 12


def pad_upc(upc: Column) -> Column:
    return upc.rlike(r"\A[0-9]+\z")


def upc_defect(upc: Column) -> Column:
    """Return the reason a UPC is invalid for matching, or null if it is valid."""
    return (
        when(upc.isNull() | (upc == ""), "upc_missing")
        .when(~pad_upc(upc), "upc_not_numeric")
        .when(length(upc) > UPC_LENGTH, "upc_too_long")
    )


def padded_upc(upc: Column) -> Column:
    return lpad(upc, UPC_LENGTH, "0")


def is_available(stock_status: Column) -> Column:
    """Check whether the stock status is ``available``, ignoring case. Null and unknown values return false."""
    return lower(stock_status).eqNullSafe("available")
