"""The platform's Structured Streaming jobs.

They share parsing and business logic with the batch jobs in :mod:`kerbflow.plans`, and resume
after a shutdown or failure without losing or duplicating messages.
"""
