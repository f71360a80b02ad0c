"""Prepare a text corpus for training language models: extract, filter, deduplicate, score, pack.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as empty, and long text is never truncated.
- Every row gets its own result, including duplicate rows and rows with a null doc_id.
- Empty input produces empty output.
- Extra columns, regardless of name, are ignored by reports and preserved by filters.

Words and n-grams are compared using roughly 64-bit hashes; lines and whole sets use 128-bit hashes.
"""
