"""Transformations from source invoice lines to cleaned lines and the star schema."""
