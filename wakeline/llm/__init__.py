"""Operators that prepare a text corpus for language model training. See README.md in this directory for the list.

Unless documented otherwise, an operator takes a DataFrame with an integer `doc_id` column and a `text` column, and
returns every input row and column along with its own output columns. All operators follow these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- A null `doc_id` sorts last. Rows that share an ID are each evaluated on their own text and rank equally.
  Duplicate rows are preserved.
- An output column overwrites an input column of the same name. All other input columns are unchanged, whatever
  their names.
- Each document is processed in full. Task memory scales with the longest document, not with corpus size.
"""
