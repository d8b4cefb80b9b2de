"""Operators that prepare text corpora for language-model training.

The operators take and return DataFrames.  Unless an operator says otherwise,
its result holds the identifier column and the columns it makes, so other
columns of the input never clash with them; repeated rows give repeated rows,
a null text counts as empty, and an empty table gives an empty result.
"""
