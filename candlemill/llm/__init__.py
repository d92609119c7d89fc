"""Operators that prepare a text corpus for training a language model.

Unless its docstring says otherwise, an operator takes a DataFrame with an integer `doc_id` and a
string `text`, and handles edge cases as follows:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are never truncated, regardless of length.
- Every input row produces one output row, even if its `doc_id` is null or duplicated.
- Other columns are never read, so their names cannot collide. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Nothing else in candlemill imports this package.
"""
