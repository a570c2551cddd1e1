"""Ready-made runs of every job and report over a warehouse or a folder of Parquet tables.

Each plan is a function of a session and the folder, and returns one DataFrame. The folder is never
changed: a plan that writes rehearses its job on a scratch warehouse and returns what it reads back.
"""
