"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and all handle
edge cases the same way:

- Every row is a document, even if its id is null or duplicated. Where order matters, rows are
  sorted by ``doc_id``, nulls last, with ties broken by the CRC-32 of the text. A repeated row
  is therefore treated as a later duplicate.
- Null text is treated as empty, and invalid UTF-8 as U+FFFD. Input text is never truncated.
- Empty input produces an empty result with the usual schema.
- Other columns may have any name and contain nulls. Reports ignore them; filters preserve them.

Nothing else in the library depends on this subpackage.
"""
