"""Sinks: written outputs of the jobs and the readers that load them back."""
