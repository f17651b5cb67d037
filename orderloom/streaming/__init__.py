"""Streaming queries over the landing folders. Each writes its tables to a store and resumes from its checkpoint.

No query uses a watermark: a document can refer to an order of any age, so late data is never dropped.
"""
