"""Operators that prepare a text corpus for language-model training.

Operators take *documents*: a DataFrame with an integer `doc_id` and a string `text`. Unless noted
otherwise, null text is treated as empty, each input row produces one output row, empty input
produces empty output, and other columns pass through, except that a result column replaces an
input column of the same name. Texts are always read in full; task memory scales with the longest
text, not with the corpus size.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
