"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

``quality_rules``       text statistics and a likelihood ratio against trusted documents
``quality_classifier``  quadratic discriminant classifier trained on quality labels
``language_id``         language identification with hyperdimensional profiles
``language_model``      document scoring with a log-bilinear language model
``boilerplate``         removal of lines repeated across a site's pages
``near_duplicates``     near-duplicate clustering by shingle similarity
``repeats``             detection of byte substrings duplicated from an earlier document
``decontamination``     exact and fuzzy matching of benchmark items leaked into documents
``byte_bpe``            byte-level BPE encoding to token ids and offsets, and decoding
``warc``                metadata and plain-text records derived from archived responses
``queries``             queries that run each operator on a folder of tables
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
