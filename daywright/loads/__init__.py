"""Idempotent table loads. Each job can be rerun after an interruption without duplicating rows."""
