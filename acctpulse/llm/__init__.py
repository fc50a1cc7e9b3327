"""Preparing large text corpora for language-model training, on Spark.

Each module holds one operator over a table of documents: quality rules, near and exact
deduplication, benchmark decontamination, packing, sharding, token counts, n-gram scoring and two
text classifiers.  ``queries`` applies each of them to a whole ``documents`` table.
"""
