"""fillwise: fleet fuel accounting as Spark DataFrame jobs.

Provider fills are conformed into one deduplicated ledger, each vehicle's month
is graded against its limits, threshold alerts are raised once, usage is
attributed to drivers through dated rosters, and telematics reports are turned
into graded tank readings.  Every job is a DataFrame-in, DataFrame-out function
so Catalyst plans the whole chain, from the Parquet scan to the final write.
"""

__all__ = ["session", "tables"]
