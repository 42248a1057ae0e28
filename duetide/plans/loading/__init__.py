"""Ingestion jobs that merge raw deliveries and change feeds into target tables."""
