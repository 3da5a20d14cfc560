"""Operators that turn raw pages, documents and conversations into training data for language models.

Nothing else in the library imports this package. Unless noted otherwise, documents are rows with an integer
`doc_id` and a `text` column. Null text is treated as empty, ids may be null or duplicated, other columns are
ignored regardless of their names, and empty input produces empty output.
"""
