"""Readers for the shop's inputs, as batch tables and as streams."""
