"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with a null ``doc_id`` are dropped;
- rows with duplicate ``doc_id`` values each produce their own result;
- other columns are ignored, regardless of their names;
- empty input produces an empty DataFrame with the usual output schema.

Nothing else in the library imports this package.
"""
