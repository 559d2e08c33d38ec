"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenization and packing.

Most operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Ties are broken by the smallest ``doc_id``, with nulls last.
- Rows with the same id and text are duplicates of one document and get the same result.
- Annotating operators preserve all input rows and columns. Result columns overwrite input columns of the
  same name, and no other column names can collide.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
