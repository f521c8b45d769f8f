"""Text corpus preprocessing for language model training.

Documents are rows with an integer `doc_id` and a `text`. All operators follow these rules, and
document any additional behaviour in their own docstrings:

- Null text is treated as an empty string. Text is always read in full, regardless of length.
- Empty input produces an empty result with the usual schema.
- Extra columns are passed through, unless overwritten by an output column of the same name.

Nothing else in the library depends on this package.
"""
