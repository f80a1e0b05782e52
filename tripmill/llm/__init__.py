"""Operators that prepare a text corpus for language model training. See ``README.md`` in this directory.

All operators follow these conventions:

- Documents have ``doc_id`` and ``text`` columns. Other columns are never read, so they cannot cause name collisions.
- Reports have one row per input row, even when IDs are null or duplicated. Empty input produces an empty report.
- ``drop_`` functions return the rows that pass the filter, with all columns unchanged.
- Texts are processed whole. A task holds a few megabytes of text at a time, or a single text if that is larger.
"""

import sys

from pyspark import cloudpickle

# Serialize this package with task closures so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
