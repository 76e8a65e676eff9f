"""Prepare text corpora for language model training.

- `url_lists`: point-in-time blocklists and allowlists, applied as of each page's fetch time.
- `hash_index`, `minhash`: exact and near-duplicate document detection.
- `suffix_dedup`, `substring_dedup`, `line_dedup`: deduplication of byte, word and line sequences.
- `quality`: a quality classifier. `pii`: PII detection.
- `positional_index`, `decontamination`: phrase search, and benchmark contamination detection built on it.
- `mixing`: training data ordering by source weight.
- `pieces`: SentencePiece tokenization with offsets into the original text, and decoding.
- `manifest`: a Merkle manifest, with proofs and auditing of corpus copies.
- `phrase_counts`, `collocations`: frequent phrase counting and collocation mining.
- `queries`: entry points that run each of these on a folder of tables.

The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
