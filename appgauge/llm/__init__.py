"""Prepare language-model training data from raw text: extract, filter, deduplicate and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as having no words. Text is never truncated, regardless of length.
- A null id is a valid id and sorts first.
- Duplicate rows (same id and text) are preserved and get the same result.
- Other columns are never read. When passed through, they are overwritten by any output column
  with the same name.
- An empty input returns an empty DataFrame with the usual output schema.
"""
