"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, an operator preserves all input rows and columns and adds its output
columns, which replace input columns of the same name.
"""
