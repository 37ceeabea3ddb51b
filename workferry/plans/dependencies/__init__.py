"""Work item graph analysis: import order and groups that must be migrated together."""
