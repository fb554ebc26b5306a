"""Schedulable batch jobs for loading, training, scoring, publishing and model comparison."""
