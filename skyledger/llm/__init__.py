"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents; ``queries`` applies
them to a folder of tables.  Executors import this package, so install it
there or pass it with ``--py-files``.
"""
