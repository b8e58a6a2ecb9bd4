"""Preparing text corpora for language-model training: deduplication, filtering, mixing, archives.

Every module holds one operator that works on any table of documents, and a
job function ``(spark, tables_dir) -> DataFrame`` that applies it to the stored
tables.  Nothing outside this package imports it.
"""
