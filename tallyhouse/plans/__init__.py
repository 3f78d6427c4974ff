"""Multi-step pipelines that read input tables and write results. All are safe to rerun."""
