"""Standalone queries for each export and reconciliation step.

Each query returns an intermediate result over full tables, which helps trace an unexpected export
row or report line to its root cause.
"""
