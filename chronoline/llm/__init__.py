"""Preparing training data for language models: deduplication, filtering, packing, archives.

Each module holds one operator (DataFrame in, DataFrame out) and, at its end,
the job that applies it to a folder of tables.  Shared pieces: ``staging``
(tables written between steps, joins that survive frequent keys), ``words``
(vectorised word codes), ``token_ids`` (fast use of a tokenizer file) and
``components`` (connected components).
"""
