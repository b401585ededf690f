"""Operators that prepare a text corpus for LLM training. See this package's ``README.md``."""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
