"""Text corpus preprocessing for language model training.

Documents are rows with ``doc_id`` and ``text`` columns. No other package depends on this one.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
