"""paddock: race-results analytics on Spark.

The library turns stored race result pages into typed race and runner tables,
builds point-in-time runner history, splits data by time, trains and scores win
and place classifiers, and settles bets over the scores, all as DataFrame jobs.

Layout:

* ``paddock.functions``: ``Column -> Column`` parsers for the scraped text fields.
* ``paddock.operators``: ``DataFrame -> DataFrame`` transforms (cleaning, history,
  evaluation, profiling, page extraction, ordering).
* ``paddock.sources``: readers and writers for the stored tables, URL lists and pages.
* ``paddock.plans``: queries and whole jobs over a folder of stored tables; each takes
  ``(spark, root)`` and returns a DataFrame.
* ``paddock.models``: feature scaling, classifiers, folds and parameter search.
* ``paddock.streaming``: Structured Streaming versions of the page jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package travel to the executors inside the tasks that call them, so a cluster
# needs neither an installed copy nor shipped files.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
