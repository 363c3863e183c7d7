"""Text corpus preprocessing for language model training.

All operators take and return DataFrames and follow these conventions:

* They read only their documented columns. When other columns are passed through, output columns
  overwrite input columns of the same name.
* Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
* A *word* is a run of characters other than ASCII whitespace. A *paragraph* is a line containing at
  least one word.
* *Corpus order* sorts by ``doc_id`` (nulls last), then by text hash. Rows that match on both are
  the same document: they get the same result and do not count as duplicates of each other.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
