"""Operators that prepare a text corpus for training a language model.

They take DataFrames and return DataFrames; :mod:`platewear.llm.queries` applies each to a data
folder. Nothing else in the library depends on this package.

Throughout, a *word* is a run of characters other than ASCII white space, and a null text is an
empty one. An operator that adds columns to its input replaces columns of the same name. One that
builds a new table ignores the columns it does not need.
"""
