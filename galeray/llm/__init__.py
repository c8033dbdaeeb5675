"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Other
columns, regardless of name, are ignored or passed through unchanged. Null text is treated as
empty. Ids may be null or duplicated: operators that report per document return one row per
input row, and identical rows get identical results. An empty input yields an empty result.
"""

from pyspark import cloudpickle

import galeray

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(galeray)
