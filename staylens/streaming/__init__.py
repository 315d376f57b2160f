"""Structured Streaming jobs: enrichment as files arrive, and running per-country counts.

Every job keeps its progress in a checkpoint folder, so a stopped job restarts where it left
off; outputs go through sinks that neither lose nor double a row on restart.
"""
from staylens.streaming.counts import latest_counts, run_country_counts
from staylens.streaming.orders import orders_so_far, run_orders_per_country

__all__ = [
    "latest_counts",
    "orders_so_far",
    "run_country_counts",
    "run_orders_per_country",
]
