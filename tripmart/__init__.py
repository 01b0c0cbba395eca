"""tripmart: ride-trip analytics on Spark.

Lands raw trip files, cleans them into a typed silver layer, loads a
snowflake warehouse behind key and constraint checks, reports demand and
fare distributions, and trains a random-forest fare model that prices whole
tables of quote requests. Every operator is a function from DataFrames to
DataFrames; jobs in :mod:`tripmart.plans` and :mod:`tripmart.streaming` wire
them to storage.
"""

__version__ = "0.1.0"
