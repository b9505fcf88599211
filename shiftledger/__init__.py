"""Spark jobs for a staffing agency's orders, assignments, timesheets and invoices.

The package is organised by what a data team runs:

* ``sources``   -- typed table loading, snapshot writing and role extracts
* ``functions`` -- column expressions shared by the jobs (masks, hashes, JSON images)
* ``operators`` -- DataFrame-in, DataFrame-out jobs: reports, quality checks,
  billing, auditing, privacy and workflows
* ``streaming`` -- Structured Streaming versions of auditing, admission,
  billing, validation and order state
* ``plans``     -- ready-to-run jobs of ``(spark, data_dir)`` that load the tables
  and call the operators with a fixed set of parameters
* ``session``   -- the Spark settings the jobs are designed for
* ``python -m shiftledger`` -- list and run the ready-made jobs
"""

__version__ = "0.1.0"
