"""Text corpus preparation for LLM training: extract, filter, deduplicate, mix and encode.

Nothing else in tillbook depends on this package. See ``README.md`` in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors only need this package's dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
