"""tarmac: batch and streaming analytics over airline on-time records,
baseball statistics, text collections and graphs, written as Spark
DataFrame jobs.

Subpackages:

* :mod:`tarmac.sources` -- raw inputs and result files.
* :mod:`tarmac.functions` -- column expressions shared by the jobs.
* :mod:`tarmac.operators` -- the jobs, as functions of DataFrames.
* :mod:`tarmac.plans` -- ready-to-run jobs over a folder of tables.
* :mod:`tarmac.streaming` -- micro-batch jobs with exactly-once restarts.
"""
