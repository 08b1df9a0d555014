"""LLM training data preparation: filtering, deduplication, formatting and tokenization.

Each operator is a DataFrame transformation in its own module, and :mod:`skyledger.llm.jobs` applies
the operators to a directory of tables. Nothing outside this package depends on it.

Operators that add columns preserve every row, including duplicates, and overwrite input columns with the
same names. Operators that return a new table read only the specified columns.
"""
