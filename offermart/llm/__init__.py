"""Operators that prepare a text corpus for training: scoring, deduplication, archives and packing.

The rest of the library doesn't import this package. Its operators share these conventions:

- A document DataFrame has an integer `doc_id` and a string `text`. Other columns pass through,
  except that an output column replaces an input column of the same name.
- An operator that scores or classifies documents returns exactly one row per input row, so empty
  input produces empty output and duplicate input rows produce identical output rows.
- A null `text` is treated as an empty string. A null `doc_id` sorts last. Rows with the same
  `doc_id` but different text are separate documents.
"""
