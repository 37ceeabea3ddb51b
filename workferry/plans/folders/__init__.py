"""Folder hierarchy: export paths, tree audits and subtree totals."""
