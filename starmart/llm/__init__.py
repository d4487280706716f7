"""Operators that prepare text, vectors and conversations for training language models.

=====================  ====================================================================================
``sharding``           Balanced Hilbert-curve sharding for file skipping on multi-column filters
``mixing``             Weighted source mixing, in blocks on a low-discrepancy schedule
``language_id``        Language identification using error-correcting output codes
``simhash``            Near-duplicate text detection using a self-join on a binary trie of fingerprints
``embedding_dedup``    Near-duplicate vector detection using an inverted multi-index
``quality``            A hashed n-gram classifier trained with follow-the-regularised-leader (FTRL)
``neighbours``         Approximate nearest-neighbour search using a hash-prefix forest
``chat_trees``         Prefix-tree conversation packing, with position ids and attention intervals
``licenses``           License detection using ordered signature rules
``chunk_reuse``        Byte-pair encoding with chunk deduplication, so shared text is encoded once
=====================  ====================================================================================
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
