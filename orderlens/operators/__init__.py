"""Generic distributed building blocks: lookups, per-order and per-person grains,
running totals and cohort cells."""
