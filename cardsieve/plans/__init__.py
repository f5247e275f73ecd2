"""Jobs: read the stored tables of a folder, run the operators and write results."""
