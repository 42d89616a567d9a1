"""Text preprocessing for LLM training: filtering, deduplication, decontamination, tokenization and packaging.

Every operator takes and returns DataFrames and processes texts in full. Unless documented otherwise, null text
is treated as empty, each input row produces one output row, and output columns overwrite input columns of the
same name. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
