"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; ``tidemark.llm.queries`` applies
them to stored tables.  Nothing else in the library imports this package.
"""
