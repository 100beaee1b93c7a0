"""Preparation of text corpora for language-model training.

Every module holds one operator with a general interface; ``jobs`` applies
them to whole tables.  Operators read only the columns they name, so other
columns of their input may have any name.
"""
