"""Operators that prepare text corpora for language-model training.

Conventions shared by the operators:

* A document is named by its ``doc_id``. Rows without one are left out, unless an
  operator says otherwise, because no result could refer to them.
* A null text counts as an empty text.
* Inputs may carry further columns of any name; only the named ones are read.
* Intermediate results go to the shared folder named by ``spark.checkpoint.dir``.
"""

from pyspark import cloudpickle

import textpulse

# Python workers may not have this package on their path, so its functions travel with the task.
cloudpickle.register_pickle_by_value(textpulse)
