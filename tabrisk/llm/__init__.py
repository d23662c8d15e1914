"""Training data preparation for language models: extraction, filtering, deduplication, scoring and tokenisation.

Nothing else in the library depends on this package. Its operators take *documents*, any DataFrame with the columns
``doc_id`` and ``text``, and follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD. Text is never truncated.
- Rows with a null id are ignored and dropped from the output.
- Ids should be unique. Each operator documents how it handles duplicate ids.
- Extra columns never affect the result, regardless of their names. Operators that pass them through overwrite any
  whose name collides with an output column.
- Empty input produces an empty result with the usual schema.
"""
