"""Text corpus preparation for language-model training: filter, deduplicate, mix, tokenise and pack.

Unless documented otherwise, operators take DataFrames with ``doc_id`` and ``text``. They handle edge cases consistently:

- Null text is treated as an empty string. Long texts are never truncated.
- Operators that identify rows by id drop rows with a null id. All others pass them through.
- Columns an operator does not reference are never read, so they cannot collide with its intermediate
  columns. A pass-through column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""
