"""Multi-step jobs that write tables: loads and table maintenance."""
