"""Layered retail warehouse on Spark.

Turns a shop's database change log and app click log into dimension tables,
detail facts and windowed summaries, plus word-list review moderation.  Every
operator is a plain function from DataFrames to a DataFrame, so the same code
runs over stored tables in batch and, where noted, over Structured Streaming.
"""

__all__ = ["session"]
