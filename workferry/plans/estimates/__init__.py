"""Approximate checks that accept a documented error in return for bounded memory or less shuffle."""
