"""Operators that prepare text corpora for language model training.

Each operator takes a DataFrame of documents with the columns ``doc_id`` and ``text`` and, where documented,
``lang`` or ``source``. Unless documented otherwise, an operator:

- Returns one output row per input row, including duplicates and rows with null ids. Empty input gives empty output.
- Preserves all input columns, whatever their names, and adds its own. An added column overwrites an input
  column with the same name.
- Processes texts of any length without truncation, and treats a null text as an empty string.
- Is deterministic: the result depends only on the rows and parameters, not on row order or partitioning.

Several operators scan their input more than once, so pass a materialised table rather than an expensive query plan.
"""
