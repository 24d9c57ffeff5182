"""Text preprocessing for language model training: cleaning, deduplication, counting and packing.

The operators take documents with an integer `doc_id` and a string `text`. Unless documented
otherwise:

- null text is treated as empty, and text is never truncated;
- when the smallest id takes precedence, null ids sort last;
- duplicate rows (same id and text) each produce their own copy of the same result;
- other columns are ignored regardless of name; operators that return the input columns pass them
  through unchanged, except for their documented output columns;
- an empty input produces an empty result with the usual schema.
"""
