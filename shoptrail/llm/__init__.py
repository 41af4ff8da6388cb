"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and sharding.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` and ignore other columns, unless
they return the documents themselves. Null text is treated as an empty string, and empty input produces
empty output. Nothing else in the library imports this package.
"""
