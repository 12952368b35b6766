"""Operators that transform document DataFrames into training data for language models.

A document DataFrame has a ``text`` column, plus an integer ``doc_id`` when rows are matched to
each other or to labels. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each row is a separate document, even if its ``doc_id`` is null or the row is a duplicate.
- An operator returns its input rows with its output columns added. These replace input columns
  of the same name; all other input columns pass through unchanged.
- Empty input produces an empty result with the usual schema.
"""
