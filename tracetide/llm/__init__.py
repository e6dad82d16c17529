"""Operators that turn a corpus of documents into training data for a language model.

They take DataFrames with ``doc_id`` and ``text`` columns, and follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Texts are never truncated.
- Operators that add columns keep every row, including duplicates, and overwrite columns with the same names.
- Operators that filter or duplicate rows pass all other columns through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.

The runnable jobs are in :mod:`tracetide.llm.queries`. Nothing else in the library depends on this package.
"""
