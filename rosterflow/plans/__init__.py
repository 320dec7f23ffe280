"""Batch jobs, grouped by subject.

A job takes a session and the folder of the input tables and returns its result. One that writes
tables also takes `out_dir`; without it, it writes to a new folder inside the cluster's shared folder.
"""
