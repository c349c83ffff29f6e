"""Preparing web documents for language-model training.

One module per operator, each a function from DataFrame to DataFrame:

* ``warc``            - write pages as WARC archives and merge their capture indexes
* ``quality``         - per-document rules held to limits set by each host's failure rate
* ``ppm``             - code length of texts under a byte-context model of the corpus
* ``lines``           - drop lines that many documents repeat
* ``language``        - language of a text and of its spans
* ``simhash``         - groups of near-duplicate documents by fingerprint distance
* ``decontamination`` - passages of benchmark items inside documents
* ``bpe``             - byte-level BPE encoding and decoding
* ``pieces``          - SentencePiece encoding and decoding
* ``spelling``        - spelling variants, each with its more frequent form
* ``search``          - the best documents for each of a set of search texts
* ``urls``            - URL blocking by listed and by mined rules
* ``privacy``         - personal data and the terms that reveal it

``queries`` applies each of them to the tables of a data folder.
"""
