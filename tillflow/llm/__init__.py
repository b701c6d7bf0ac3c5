"""Text corpus preparation for LLM training: filtering, deduplication, mixing, archives and formats.

Nothing else in the library depends on this package. Its NumPy and Arrow code is pickled by value and shipped with
each task, so executors need the third-party libraries but do not need ``tillflow`` installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
