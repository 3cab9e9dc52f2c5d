"""Operators that prepare text corpora for language-model training.

They take a DataFrame of *documents* with an integer ``doc_id`` and a ``text`` column, and some also
read ``lang`` or ``source``. Unless documented otherwise:

- each input row produces one output row, including duplicates and rows with null ids;
- null text is treated as empty, and long texts are never truncated;
- other columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.
"""
