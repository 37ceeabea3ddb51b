"""Export of work items to import-ready CSV files per mission, and validation of the exported data."""
