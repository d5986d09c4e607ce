"""Operators that prepare a text corpus for training language models.

They take DataFrames with an integer ``doc_id`` and a ``text``, or web pages with a ``url`` and ``html``. The rest of
the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need the third-party libraries installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
