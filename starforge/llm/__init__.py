"""Operators for preparing language-model training data at cluster scale.

Each module holds one operator with its own interface; ``jobs`` applies them to stored tables.
"""
