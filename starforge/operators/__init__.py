"""Reusable DataFrame operators."""

from starforge.operators.keys import dense_index, enforce_not_null, not_null_violations, surrogate_key

__all__ = ["dense_index", "enforce_not_null", "not_null_violations", "surrogate_key"]
