"""Text corpus preparation for language model training: filtering, deduplication, counting and mixing.

Operators take DataFrames and read only their documented columns, so extra columns never cause name collisions.
Null text is always treated as empty, text is never truncated, and an empty input produces an empty result with
the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
