"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, vectors or urls:

* ``quality``     rejection rules whose cutoffs are certified on labelled documents
* ``lines``       removal of lines repeated across documents, batch by batch
* ``simhash``     near-duplicate groups from 64-bit fingerprints
* ``licenses``    licence notices found inside longer texts
* ``urls``        allow and block rules for urls, by exact filter cascades
* ``pieces``      encoding to and decoding from subword pieces with scores
* ``packing``     token sequences filled with whole documents
* ``sharding``    balanced shards over fixed virtual slots
* ``neighbours``  nearest vectors through a forest of random-projection trees
* ``katz``        backoff n-gram scores of documents
* ``filter_audit`` what document filters remove in every order they could run in
* ``minhash``     near-duplicate groups from the overlap of word shingles
* ``phrases``     phrases whose words occur together more often than apart

``hashing`` holds the n-gram hashes that the last two share.

``queries`` applies each of them to the landed tables of a folder.
"""
