"""Fees and subscriptions."""
