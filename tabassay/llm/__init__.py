"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions.

- A document has an integer `doc_id` and a `text`. Null text is treated as empty, and text is never truncated.
- A word is a sequence of characters other than ASCII whitespace. Lowercasing applies only to A-Z.
- Other input columns never collide with output columns: they are ignored, or returned in the `document` struct.
- Empty input produces an empty result with the usual schema.
"""
