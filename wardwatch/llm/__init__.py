"""Text corpus preparation for LLM training: cleaning, deduplication, mixing and packing.

Documents are rows with ``doc_id`` and ``text`` columns. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
