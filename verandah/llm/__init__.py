"""Text corpus preprocessing for language model training.

All operators follow these conventions unless documented otherwise:

* Null text is treated as an empty string, and text is never truncated.
* Rows with a null id are ignored. Rows are deduplicated by id, keeping the greatest value.
* Operators read only the columns they specify, so other names cannot collide with internal ones.
  Operators that filter or rewrite documents pass the other columns through.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
