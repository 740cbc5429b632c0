"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators are listed in the README.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
