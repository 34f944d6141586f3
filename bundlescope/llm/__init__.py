"""Operators that prepare text corpora for training language models.

Every operator is a function from DataFrame to DataFrame.  Most read one text
column of a table; rows and texts may be null, empty, repeated or very long,
and columns an operator does not name are ignored unless its docstring says
that it keeps them.
"""
