"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise:

* null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD;
* every input row produces output, so duplicates are preserved and empty input gives empty output;
* other columns pass through, but an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
