"""Whole jobs over the star schema and the named queries built on them."""
