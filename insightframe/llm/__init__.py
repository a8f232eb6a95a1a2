"""Operators that prepare text corpora for training language models.

Python functions of this package run inside Spark tasks; they are sent to the executors by
value, so workers need NumPy, pyarrow, tokenizers, tiktoken, sentencepiece and xxhash but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
