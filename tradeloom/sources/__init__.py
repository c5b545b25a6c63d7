"""Readers of landed inputs and warehouse tables, and the sinks that write them."""
