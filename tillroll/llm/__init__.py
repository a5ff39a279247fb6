"""Corpus preparation for language model training: extraction, filtering, deduplication and mixing.

Documents have an integer ``doc_id`` and a ``text`` column; web pages have ``page_id``, ``url`` and ``html``.
Operators that return their input rows preserve extra columns, unless an output column has the same name.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
