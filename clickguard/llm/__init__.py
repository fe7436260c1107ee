"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames; ``queries`` runs them over a folder of
tables. Nothing else in the library depends on this subpackage.
"""
