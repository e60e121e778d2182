"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents, vectors or pages;
``queries`` applies them to whole tables of a folder. Nothing else in the
library imports this package.
"""
