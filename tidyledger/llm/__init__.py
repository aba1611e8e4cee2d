"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names, picks the columns it needs (so extra columns never
clash), and states in its docstring what it does with missing, empty and repeated rows.
"""
