"""Operators that prepare a text corpus for training language models.

A *corpus* is a DataFrame with an integer ``doc_id`` and a string ``text``. All operators handle edge cases
consistently:

- Null text is treated as an empty string, and text is never truncated.
- A null ``doc_id`` sorts last. Rows with the same id but different text are separate documents.
- Rows with the same id and text count as one document, and each row receives that document's result.
- Extra columns are allowed. Reporting operators ignore them. Operators that filter or rewrite pass them
  through, overwriting any column with the same name as one they add.
- An empty corpus produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
