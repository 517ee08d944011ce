"""tickerlake: a Spark-native daily stock-market lake.

Lands zipped CSV datasets in a Parquet lake, registers catalog tables, finds
and repairs schema drift between files, merges per-stock price files with
company metadata into one typed history table, and answers dashboard, risk
and data-quality questions over it with DataFrames, SQL and Structured
Streaming.
"""
