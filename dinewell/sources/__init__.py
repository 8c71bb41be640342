"""Readers: landed JSON pages, dated TSV extracts, the country file and run logs."""
