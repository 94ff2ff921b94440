"""Readers for the claims tables and the raw submission feed."""
