"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator as DataFrame functions together with the query
that applies it to a folder of source tables: quality rules, near-duplicate
joins, line deduplication, source mixing, token counts, byte-level encoding,
HTML extraction, embedding deduplication, a quality classifier, chat formatting,
repeated word windows, periodic runs and the repair of conversations. Nothing else in the library imports this package.
"""
