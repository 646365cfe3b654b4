"""Text corpus preprocessing for language model training.

Each operator has its own module, and ``reports`` applies them to a directory of tables. Nothing else
in the library depends on this package.

Unless documented otherwise, operators treat null text as empty, never truncate text, return an empty
table for empty input, and treat repeated rows as duplicates of one another.
Unused columns are ignored, and output columns replace existing columns with the same name.
"""
