"""Structured Streaming jobs that update stored tables as payments arrive.

Payments can arrive weeks late and must not be dropped, so no job uses a watermark. Redelivered payments
are deduplicated by ID in Spark's state store, which therefore grows by one ID per payment.
"""
