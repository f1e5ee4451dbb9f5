"""Readers for stored tables and for folders of incoming CSV files and workbooks."""
