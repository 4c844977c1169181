"""Multi-step pipelines that build the warehouse and prepare its data for findings and reports."""
