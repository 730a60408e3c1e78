"""navsentry: find, score and explain pricing errors in fund NAV time series on Spark.

The library is a set of DataFrame transformations.  Raw fund records and a raw
daily price feed become a fund dimension and a daily NAV panel; rolling
features, per-fund statistical detectors (z-score, isolation forest, local
outlier factor) and a materiality screen score each fund-day; the riskiest
breaches are queued for written explanations from a caller-supplied language
model.  Every step partitions by fund, so work scales with the number of funds.
"""

__all__ = ["session", "schemas", "jobs"]

import sys

from pyspark import cloudpickle

# Python functions that run inside Spark tasks (the per-fund models, the
# response parser) are pickled together with this package's code, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
