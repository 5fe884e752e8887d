"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with at least ``doc_id`` (an integer) and ``text``.
Unless documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string. Texts are processed whole, so a task needs enough memory
  for a few megabytes of text or for its longest document.
- Every row gets a result, including duplicate rows and rows with a null or duplicate ``doc_id``.
- Other columns pass through unchanged, regardless of their names and values. A column with the
  same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""
