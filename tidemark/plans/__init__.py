"""Composed plans: the polling iteration, reports and table jobs.

Each job takes a Spark session and the folder holding the stored tables and
returns a DataFrame; jobs that write tables return what they wrote, read back.
"""
