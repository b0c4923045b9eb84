"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with `doc_id` and `text`. Unless documented otherwise:

- All input rows and columns are preserved and output columns are added. An input column with the
  same name as an output column is overwritten; no other name collisions can occur.
- Null text is treated as empty. Ids may be null or duplicated: each row is a separate document.
- Empty input produces an empty result with the usual schema.
- Each text is processed whole. Task memory scales with the longest text, not the corpus size.
- A word is a run of characters other than ASCII whitespace (space, and tab to carriage return).

Nothing else in the library imports this package.
"""
