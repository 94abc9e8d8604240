"""Batch jobs that write to the lake. Each takes its directories as arguments and is safe to rerun.

Every module also declares the tables that its jobs own, as functions of the zone directory.
"""
