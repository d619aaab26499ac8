"""Operators that prepare training data for language models. Nothing else imports this package.

Its task functions are pickled by value, so the package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
