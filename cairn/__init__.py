"""cairn: a Spark library that takes large, messy claim tables from raw
records to evaluated classifiers.

The package registers itself for pickling by value, so functions that
Spark ships to Python workers (pandas UDFs, ``applyInPandas``) carry their
code with them and executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
