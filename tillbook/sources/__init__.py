"""Readers for invoice line sources and writers that export results to downstream tools."""
