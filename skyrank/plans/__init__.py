"""Route analytics: normalisation, rankings, windows, reference data and jobs."""
