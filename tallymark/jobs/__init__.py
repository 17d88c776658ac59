"""Batch jobs that connect operators to storage, with validation, quarantine and safe reruns."""
