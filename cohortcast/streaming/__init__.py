"""Structured Streaming versions of the batch plans.

Each job maintains a table whose final content is independent of arrival order and micro-batch boundaries. Late data is
never dropped, so there are no watermarks. Restarting a job on the same folder resumes it from its checkpoint.
"""
