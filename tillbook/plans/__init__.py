"""Predefined queries. Each takes a SparkSession and the source table folder and returns a DataFrame.

Plans that write also accept an ``output`` folder, which defaults to a new folder on the cluster's
shared storage. ``sql/`` holds plain SQL reference implementations used by the tests.
"""
