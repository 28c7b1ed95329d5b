"""DataFrame operators: graph tables, the rank loop, traversals, normalised ranks,
random walks, sketches, embeddings and classification."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
