"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of documents; ``jobs``
applies the operators to the tables of a corpus folder.
"""
