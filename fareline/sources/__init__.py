"""Readers for the landed tables, with declared schemas."""
