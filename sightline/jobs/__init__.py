"""End-to-end batch jobs that read input paths and write output. Each is safe to rerun, even after an interruption."""
