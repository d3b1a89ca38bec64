"""DataFrame-to-DataFrame operators of the warehouse load, checks and reports."""
