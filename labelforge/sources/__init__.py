"""Readers and folder views over file listings and training logs."""
