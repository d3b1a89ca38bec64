"""Whole jobs: loading the warehouse and running reports over a folder of tables."""
