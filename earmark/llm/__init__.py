"""Operators that turn a raw text corpus into training data for a language model.

``jobs`` applies each of them to the corpus tables. Nothing else in Earmark depends on this package.
"""
