"""Readers and writers: warehouse tables, registry payloads, the training table and logs."""
