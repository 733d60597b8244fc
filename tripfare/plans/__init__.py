"""Multi-step plans (the fare model, the one-pass report refresh) and the runnable batch jobs."""
