"""Operators for preparing text corpora: cleaning, deduplicating, scoring,
formatting and encoding documents, pages and conversations.

Each module holds one operator (DataFrame in, DataFrame out) and, at its end,
the job that applies it to a whole table under a root folder.
"""
