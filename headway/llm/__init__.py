"""Operators that turn a crawl of text documents into training data.

Executors receive the functions of this package with each job, so only the
machine that starts a job needs the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
