"""Nested order documents from the shop API."""
