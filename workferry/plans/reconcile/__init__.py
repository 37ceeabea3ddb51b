"""Reconcile a schema before and after a migration, from table level down to individual cells."""
