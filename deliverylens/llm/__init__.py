"""Preparation of text corpora for training language models.

Operators work on any DataFrame and add columns or return tables of their own;
``queries`` applies them to the corpus tables of a folder.
"""
