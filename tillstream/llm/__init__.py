"""Operators that turn a raw text corpus into training data for language models.

* Filtering and cleaning: `language`, `secret_scan`, `jaccard_join`, `substring_dedup`.
* Dataset mixing and formatting: `mixing`, `chat`.
* Tokenization: `bpe`, `token_files`.
* Vector search: `adaptive_scan`, `exact_search`.

`jobs` applies them to the tables in a data directory. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
