"""Write pipelines: integration, dimension and fact loads, cube maintenance, order intake and migrations.

Every pipeline starts from the stored tables and is idempotent: a rerun, even after a failure, adds no duplicates.
"""
