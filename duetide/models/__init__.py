"""Models trained on the snapshot history with Spark MLlib. Results are reproducible across runs."""
