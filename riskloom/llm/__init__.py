"""Text corpus preparation for language-model training: filtering, deduplication, scoring and packing.

Operators take documents as a DataFrame with `doc_id` and `text`, and handle edge cases consistently:

- Null text is treated as empty, and long texts are never truncated.
- Every row is a document, so duplicate rows are each counted and each get a result.
- An ID identifies one text. Rows with a null ID are distinguished by their text.
- Other columns are ignored regardless of their names, and empty input produces an empty result.
"""
