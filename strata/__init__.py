"""strata: feature engineering, time-series features and statistical models on Spark.

Functions shipped to Python workers (grouped pandas functions and partition
accumulators) are pickled by value, so executors need no installed copy of this
package, only PySpark, NumPy and pandas.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
