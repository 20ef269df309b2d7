"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Its operators share these conventions:

* Null text is treated as an empty string, and empty input produces empty output.
* Columns that an operator does not use pass through unchanged, regardless of their names. Output
  columns overwrite existing columns with the same name.
* Python code runs on Arrow batches inside tasks; Spark handles grouping and joins.
"""
