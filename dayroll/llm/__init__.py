"""Preparing text corpora for model training: one module per operator.

Nothing else in the library imports this package.  Each module documents the
method it uses, what it returns for odd input, and the bounds of anything it
broadcasts or collects.
"""
