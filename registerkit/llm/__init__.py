"""Operators that turn a web crawl into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as empty, and text is processed in full regardless of length;
- rows with a null id are never compared with other rows;
- duplicate rows get the same result, and empty input produces empty output;
- extra columns are ignored or passed through, and output columns overwrite any of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
