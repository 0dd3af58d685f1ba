"""Operators that turn a table of documents into training data for language models.

Nothing else in the library imports this subpackage. Each operator takes and returns DataFrames;
``crawlprep.llm.plans`` provides a prebuilt pipeline that runs each one on a directory of tables.

Unless documented otherwise, an operator reads ``doc_id`` (an integer) and ``text``, treats null
text as empty, passes other columns through, and overwrites any input column that has the same
name as an output column.
"""
