"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer `doc_id` column and a `text` column, and follow these
conventions unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, including duplicates and rows with a null `doc_id`.
- Empty input produces an empty result with the same output schema.
- Other columns pass through, unless overwritten by an output column of the same name.
"""
