"""Text preparation for language-model training: filtering, deduplication, scoring and packing.

Nothing else in the library depends on this package. Its operators read ``doc_id`` and ``text``, and
follow these rules unless documented otherwise:

* Every input row produces a result, so duplicates are preserved and empty input gives empty output.
* Null text is treated as an empty string. A null ``doc_id`` is kept and sorts last.
* Rows that share a ``doc_id`` but differ in text are different documents.
* Texts are never truncated.
* Other input columns are ignored, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
