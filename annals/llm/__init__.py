"""Text corpus preprocessing for language-model training.

``neighbours``       nearest-neighbour vector search using a permutation index.
``ppm``              text log probabilities using prediction by partial matching (PPM).
``bpe``              byte-pair encoding and decoding.
``language_id``      hierarchical language identification (family, then language) using SVMs.
``extraction``       main content extraction from web pages using per-host consensus.
``chats``            deduplication of conversation snapshots and chat rendering.
``simhash``          near-duplicate text clustering.
``pii``              PII detection using rules and bootstrapped contexts.
``decontamination``  detection of passages that overlap with benchmarks.
``toxicity``         toxicity scoring of deobfuscated text.

``queries`` applies each of them to the corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
