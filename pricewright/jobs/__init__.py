"""Batch jobs that combine operators and models and write to caller-specified output paths."""
