"""Operators that turn a large text corpus into training data for language models.

Nothing else in the library imports this package. ``runtime.prepare_session`` configures a session
for the operators, and ``queries`` applies each of them to a directory of tables.
"""
