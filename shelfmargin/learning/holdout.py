"""Split items into training and holdout sets."""

from pyspark.sql import Column
from pyspark.sql.functions import col

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Check whether a row is in the holdout set. Splitting by item keeps near-identical listings in the same set."""
    return (col("wm_id") % HOLDOUT_MODULUS).eqNullSafe(0)
