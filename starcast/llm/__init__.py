"""Operators that prepare text and embeddings for training language models.

``language_id``      language identification, with rejection of unrecognized texts
``lm_scoring``       log-probability and perplexity under an n-gram model of the corpus
``line_dedup``       line-level deduplication across documents
``passage_dedup``    deduplication of long repeated passages
``simhash``          near-duplicate text clustering
``embedding_dedup``  near-duplicate embedding clustering by cosine similarity
``exact_search``     exact top-k inner product search
``whitening``        PCA whitening of embeddings
``license_scan``     detection of mentioned or declared licences and their terms
``prefix_trie``      common prefixes across conversations
``mixing``           per-document sampling for a weighted mixture of sources
``sharding``         size-balanced sharding without splitting groups
``pieces``           SentencePiece encoding and decoding

``queries`` applies these operators to a directory of tables. The remaining modules are shared utilities.
"""
