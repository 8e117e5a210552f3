"""Warehouse tables composed from the operators, and the jobs that load and publish them."""
