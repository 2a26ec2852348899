"""Text preprocessing for language model training: archives, filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``, ``html``).
Null text is treated as empty. IDs may be null or duplicated; each operator documents how it handles them.
Operators that add columns overwrite existing columns of the same name and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors do not need the library installed. Code that runs in tasks must therefore
# reference only this subpackage and installed packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
