"""vitae: a Spark engine for semi-structured career profiles.

JSON profile documents of two shapes are turned into a fixed-column table,
kept current from a change log (batch or Structured Streaming), searched by
lexemes and patterns, validated by reports, and snapshotted, exported and
restored.  Every job is a DataFrame plan; nothing passes through the driver.
"""

import sys

from pyspark import cloudpickle

from vitae.session import configure, work_dir

# Functions of this package that run in Python workers (the stemmer) are
# shipped with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["configure", "work_dir"]
