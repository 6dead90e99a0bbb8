"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` (long) and ``text`` columns. Unless
documented otherwise, null text is treated as empty, texts are processed in full, empty input yields
empty output, and all other columns are ignored or passed through unchanged, regardless of name.
Per-task memory scales with the longest document, not with corpus size.
"""
