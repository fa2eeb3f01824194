"""Text preprocessing for language model training: extraction, cleaning, deduplication and packing.

Unless documented otherwise, operators take a DataFrame of documents with an integer ``doc_id``
column and a ``text`` column, and follow these conventions:

* Operators read only the columns they name, so extra input columns cannot cause name collisions.
* ``doc_id`` identifies a document. Rows with a null id are dropped, and rows with the same id are
  treated as duplicates.
* Texts are processed in full regardless of length, so each must fit in a single task.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
