"""Operators that prepare a corpus of documents for training a language model.

``jaccard``          near-duplicate detection using a similarity join on word shingles
``passages``         passage-level deduplication across documents
``lines``            deduplication of repeated line sequences
``decontamination``  benchmark overlap detection
``toxicity``         toxicity scoring with a weighted lexicon, and lexicon training
``secrets``          credential detection using patterns and randomness tests
``spelling``         clustering of words at edit distance 1 from a much more frequent word
``filter_audit``     impact of quality filters individually, combined and in every order
``neighbours``       nearest-neighbour search by inner product
``cosine_join``      near-duplicate detection for vectors
``mixing``           upsampling and downsampling of sources to target weights
``sharding``         bin packing of indivisible groups into shards
``warc``             web archive (WARC) reader and writer
``queries``          entry points for running each operator on a directory of Parquet tables

A *document* is a row with an integer ``doc_id`` and a ``text``. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, PyArrow, pandas and pyahocorasick but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
