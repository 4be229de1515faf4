"""Inputs of a load: the tables of a folder, the worklist and the compressed archive."""
