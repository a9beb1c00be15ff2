"""Operators that turn a raw text corpus into training data.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column; a vector table has an
integer ``vec_id`` and an ``embedding`` column. Operators that add columns overwrite existing
columns of the same name and pass all others through. Words are delimited by ASCII whitespace
unless an operator documents otherwise.

=========================  ====================================================================
``quality``                select text similar to high-quality examples by importance resampling
``minhash``                cluster and remove near-duplicate documents
``passages``               remove long repeated passages using a sparse suffix array
``mixing``                 upsample and downsample documents to match target source weights
``bpe``                    encode and decode with a byte-pair vocabulary
``language``               identify languages
``toxicity``               normalize obfuscated spelling and score toxicity
``urls``                   allow or block pages by URL
``pivot_search``           exact top-k search by inner product
``embedding_dedup``        cluster near-duplicate vectors
``whitening``              centre vectors, rotate onto principal axes and scale to unit variance
``fingerprints``           fingerprint documents and detect changed paragraphs between versions
``merkle``                 compute a dataset's Merkle root and prove or audit individual rows
=========================  ====================================================================
"""
