"""Readers of triple lines and rank lines, edge extraction and line quarantine."""
