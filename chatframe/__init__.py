"""chatframe: chat-bot records and decision matrices as Spark jobs.

Every operator takes DataFrames and returns a DataFrame, so one function
serves a single chat, every chat at once, a batch log or a stream.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
