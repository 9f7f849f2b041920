"""cartpath: purchase-path analytics on Apache Spark.

Shopping events are cut, per user and channel, into purchase paths: the
events up to and including a ``PURCHASE``.  Each closed path is judged by
the channel's rule version in force when the purchase arrived, and paths
longer than the rule's threshold become alerts.  The same DataFrame
operators serve batch replay, incremental batch and Structured Streaming.
"""

import sys

from pyspark import cloudpickle

from cartpath.constants import EVENT_TYPES, PURCHASE

# Functions of this package that run on executors (pandas state and group
# functions) travel by value, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["EVENT_TYPES", "PURCHASE"]
