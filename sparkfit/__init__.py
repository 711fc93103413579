"""sparkfit: sampling, least-squares training and k-means clustering as Spark jobs.

Functions of this package that run inside Python workers (the few
``mapInPandas``/``applyInPandas`` steps and caller-supplied callbacks) are
pickled by value, so executors need only PySpark, NumPy and pandas installed.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
