"""Text preprocessing for language model training: filtering, scoring, deduplication, redaction and packing.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row gets its own result, including duplicate rows and rows with a null ``doc_id``;
- other columns, regardless of name, are omitted from scores and passed through filters unchanged;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
