"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with a ``text`` column (``url`` for the URL filter) and, unless documented otherwise,
returns one row per input row, including duplicates. Input columns pass through unless an output column has the
same name and replaces them. Empty input produces an empty result. Texts are processed whole, so task memory scales
with the longest text. Character-level operations treat invalid UTF-8 bytes as U+FFFD.
"""
