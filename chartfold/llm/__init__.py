"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Its operators follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as replacement characters.
- IDs may be null or duplicated. Rows are processed independently, so duplicate rows produce duplicate results.
- An output column overwrites an input column of the same name. No other column name is reserved.
- Empty input produces empty output.

Operators that materialize their input accept ``keep``, the columns to pass through to the output.
Omit the text column if it is not needed downstream.
"""
