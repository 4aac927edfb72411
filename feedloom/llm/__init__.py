"""Operators that prepare a text corpus for language model training.

Operators take a *documents table* with an integer ``doc_id``, a ``text`` column, optional ``lang``, ``source``
and ``n_chars`` columns, and any extra columns. Unless documented otherwise:

- Null text is treated as an empty string, but remains null in the output.
- Null IDs are allowed and sort last.
- Rows with the same ID but different text are distinct documents.
- Extra columns may have any name. Operators that return the table pass them through, except that an
  added column overwrites an existing column with the same name.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
