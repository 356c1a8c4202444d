"""Resale analytics on Spark: find retail items that sell at a profit on a marketplace, and track inventory."""
