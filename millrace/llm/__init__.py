"""Prepare a text corpus for training language models: filter, deduplicate, tokenize and search."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
