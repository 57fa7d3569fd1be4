"""Prepare a text corpus for language model training: cleaning, deduplication, scoring, encoding and packing.

Every operator takes a DataFrame of documents with ``doc_id`` (bigint) and ``text``. Unless documented otherwise:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Every row is a separate document, even if its id is null or duplicated. Null ids sort last.
- Extra columns may have any name. Reports drop them; filters and text transforms pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
