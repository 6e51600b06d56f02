"""Operators that turn raw documents, web pages and chats into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with a long ``doc_id`` and a string
``text``, treats null text as an empty string, and ignores all other columns regardless of name.
The rest of the library does not depend on this package.
"""
