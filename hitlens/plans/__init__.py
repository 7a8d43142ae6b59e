"""End-to-end jobs that chain the operators: export, load, sync and ready-made queries."""
