"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, operators
treat each row as a separate document even if its id is null or duplicated, treat null text as empty, ignore other
columns, and return an empty result for an empty corpus. A *word* is a run of characters other than ASCII whitespace.

The rest of the library does not depend on this package. See this package's ``README.md`` for operator details.
"""
