"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Document operators read `doc_id` and `text` and follow these conventions:

- Null text is treated as an empty string. Text is never truncated.
- Each input row produces one result. Rows are keyed by (`doc_id`, `text`), so null or duplicate ids
  are safe, and rows with the same id and text get the same result.
- Other columns never affect the result, regardless of name. Filters and transforms pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
