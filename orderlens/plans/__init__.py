"""Multi-step batch jobs that read a data directory and publish tables."""
