"""Summaries, chart tables, audits and exports for the transfer and card logs."""
