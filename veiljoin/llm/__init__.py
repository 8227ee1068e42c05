"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

- Null text is treated as empty, and text of any length is processed without truncation.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Operators that return the input documents pass them
  through, except that an output column overwrites an input column of the same name.

Each operator documents how it handles null ids, duplicate rows and ties. Intermediate tables are
written to the shared checkpoint directory, so losing an executor only reruns that executor's tasks.
"""
