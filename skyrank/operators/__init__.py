"""Generic DataFrame operators: ranking, windows, row index, sketches, arrival order."""
