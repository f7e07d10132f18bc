"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, null
text is treated as empty, every row produces its own result (including duplicates and rows with a null id), other
columns are ignored regardless of name, and empty input produces empty output.
"""
