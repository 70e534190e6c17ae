"""The jobs: refreshes, checks, models and reports.

Each registered job has the form ``job(spark, root, **params)`` where ``root``
is the folder holding the raw exports and the job log; it returns a DataFrame.
Jobs that store tables write them under the cluster's shared folder unless a
table is passed in.
"""
