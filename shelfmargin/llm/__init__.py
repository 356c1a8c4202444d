"""Operators that turn a text corpus into training data: filters, deduplication, scoring, sharding and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
