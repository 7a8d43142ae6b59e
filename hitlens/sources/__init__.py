"""Readers and writers: exported hits, routing rules, the staging area and the stores."""
