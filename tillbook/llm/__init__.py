"""Corpus preparation for language models: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this package. Its operators share these conventions:

- Documents have ``doc_id`` and ``text`` columns; vectors have ``vec_id`` and ``embedding`` columns.
- Null text is treated as an empty string, and text is never truncated on read.
- Operators read only the columns they specify, so other columns can have any name.
  ``carry`` lists the passthrough columns; a result column replaces one with the same name.
"""
