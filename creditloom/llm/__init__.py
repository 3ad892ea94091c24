"""Operators that prepare text corpora for training language models.

Unless documented otherwise, an operator preserves all input rows (including duplicates) and columns, and
adds its output columns, replacing any input columns of the same name. Null text is treated as empty,
invalid UTF-8 bytes are treated as U+FFFD, and an empty input produces an empty output.
Each text is processed in full, so a task's memory usage is proportional to its longest text.
"""
