"""Operators that prepare documents, pages and vectors as model training data.

Each module holds one operator; ``queries`` applies them to stored tables.
"""
