"""Multi-step batch jobs that combine the operators and persist their output."""
