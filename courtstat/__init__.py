"""courtstat: basketball box-score analytics on Spark.

Functions run on executors (the pandas UDFs and grouped-map functions) are
pickled by value, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
