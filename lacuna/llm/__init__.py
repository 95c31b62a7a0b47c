"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with `doc_id BIGINT` and `text STRING`. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, so duplicate rows and null `doc_id` values are preserved.
- An empty input produces an empty result with the usual schema.
- Extra columns are ignored regardless of their names. Reports drop them, and filters pass them through.
"""
