"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. Tables are ``documents``
(doc_id, text, lang, source, n_chars), ``labels`` and ``conversations``;
``queries`` applies each operator to its whole table.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage that run in tasks travel with their job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
