"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``,
``source``, ...). Operators read the columns they name, ignore all others (so
extra columns, whatever their names, do no harm), take a null text as empty and
return a new table. ``queries`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
