"""Operators that turn raw crawls into training data for language models.

Archives, main-text extraction, exact and near duplicates (texts, passages,
embeddings), toxicity and quality filters, source mixing and sequence packing.
Every operator takes and returns DataFrames; ``jobs`` applies them to the
tables of a corpus folder.
"""

import sys

from pyspark import cloudpickle

# The code that runs inside Python workers travels with each task, so the
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
