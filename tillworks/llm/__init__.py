"""Operators that turn crawled text into training data for language models.

A *documents* DataFrame has ``doc_id`` and ``text`` columns and may have others. Unless an
operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be null or duplicated. Each row is evaluated on its own text.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with their tasks.
# Executors need the third-party libraries but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
