"""Whole jobs: the warehouse, the star-schema loads and the reports over them."""
