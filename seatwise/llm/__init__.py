"""Prepare text corpora for training language models.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
select the columns they need first, so extra columns have no effect, whatever their names. Empty
input gives an empty result, and texts are never truncated. Each operator documents how it handles
nulls, ties and duplicate rows.

Nothing else in the library depends on this package.
"""
