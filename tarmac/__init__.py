"""tarmac: flight-delay and aviation-weather analytics on Spark DataFrames.

Every job is a function from DataFrames (or a folder of Parquet tables) to a
DataFrame, expressed with the DataFrame API so that Catalyst plans the scans,
joins and shuffles.
"""

__all__ = ["config"]
