"""Preparing text corpora for language-model training.

Each module holds one job over a table of documents or pages; ``corpus_jobs``
has the ready-made queries with production settings.  Nothing else in the
library imports this package.
"""
