"""Text corpus preparation for language-model training.

Each module provides one DataFrame-to-DataFrame operator, and ``queries`` applies them to a
folder of tables. Nothing else in the library depends on this package.

Per-document operators return every input row, including duplicates, with their results as
additional columns. An input column of the same name is overwritten; all others pass through.
"""
