"""Storage layer: the input data directory and the table store maintained by the jobs."""
