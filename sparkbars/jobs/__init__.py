"""Multi-step jobs that read from and write to the given directories. Each is safe to rerun after an interruption."""
