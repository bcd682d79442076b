"""Operators for building language-model training data from document tables.

Every operator takes a DataFrame of documents and the names of its id and text
columns, and works on whole texts.  Row-local operators are column functions;
the others return their own result columns beside the id.
"""
