"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer `doc_id` and a `text` column, and handle edge cases consistently:

- Null text is treated as an empty string. Texts are never truncated.
- Every row is a document, even if its id is null or duplicated. Where order matters, documents are sorted by ascending
  id with nulls last, and ties are broken by a hash of the text.
- Empty input produces an empty result.
- Extra columns may have any name. Functions that return documents pass them through, and the rest ignore them.
"""
