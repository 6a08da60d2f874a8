"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames with the columns its docstring names, reads
no other columns and returns only its own, so extra columns never clash.
"""
