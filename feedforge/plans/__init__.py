"""The user, service, billing and transaction jobs, their marts and their reports.

Functions that take ``(spark, root)`` read the raw feeds from the folder ``root`` and
return a DataFrame; the DataFrame-level functions they compose are usable on their own.
"""
