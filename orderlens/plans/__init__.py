"""Analyses over the seven-table model. Each function takes a ``Model`` and returns a lazy
DataFrame; nothing runs until the caller acts on it."""
