"""Operators that prepare a text corpus for language model training.

They take and return DataFrames, and share these conventions:

* A document is a row with ``doc_id`` and ``text``. Null text is treated as empty, and input text
  is never truncated. Words are delimited by ASCII whitespace.
* Other columns pass through regardless of name, except that an output column overwrites an input
  column with the same name.
* Empty input produces an empty DataFrame with the usual output schema.
* Results are independent of input order and partitioning. Reused intermediate results are first
  materialized under ``spark.checkpoint.dir``, so they survive executor loss.
"""
