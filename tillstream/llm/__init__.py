"""Operators for preparing LLM training data from a web crawl. The rest of the library does not depend on them.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` columns. It ignores all
other columns regardless of name, treats null text as an empty string, and returns no rows for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
