"""Jobs that modify tables: pre-migration cleanup and post-migration repair.

Each job verifies its output before committing it and never deletes its input.
"""
