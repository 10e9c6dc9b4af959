"""Corpus preparation for language model training: filtering, deduplication, scoring, tokenization and auditing.

A *document* is a row with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- it returns one row per input row, including duplicates and null ids, and no rows for empty input;
- null text is treated as empty, and text is never truncated, regardless of length;
- other columns pass through, except that an output column overwrites an input column of the same name.

Nothing else in the library depends on this package.
"""
