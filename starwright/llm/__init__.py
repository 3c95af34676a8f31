"""Operators that prepare web text for training language models.

Nothing else in the library imports this package. It is the only one that runs Python on the
executors, which must have numpy, pandas, pyarrow, tiktoken and xxhash installed.
"""
