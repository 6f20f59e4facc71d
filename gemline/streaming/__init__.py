"""Structured Streaming jobs: quote guard, feed-change routing and unanswered requests.

Each job reads a table as a file stream, keeps its checkpoint under the
cluster's shared ``spark.checkpoint.dir`` and can be stopped and restarted
at any point without repeating or losing output.
"""
