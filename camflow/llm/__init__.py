"""Operators that prepare text for language-model training.

Each module holds one operator on DataFrames: cleaning (personal data,
quality, web addresses), removal of repeated text at several grains
(documents, near copies, lines, phrases, bytes), removal of evaluation
passages, and encoding into vocabulary pieces.
"""
