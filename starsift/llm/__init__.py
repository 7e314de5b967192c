"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- Documents have an integer ``doc_id`` and a ``text``. Null text is treated as empty.
- Operators that score or flag rows preserve all input rows and columns, and append their own. An
  output column replaces an input column of the same name; no other name is reserved.
- Ids may be null or duplicated. Rows with equal values in the columns read get equal results.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
