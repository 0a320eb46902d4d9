"""Operators that turn a web crawl into training data for language models.

Each operator is a DataFrame transformation. `queries` applies them to a folder of tables. The rest
of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
