"""Plans: the warehouse loads and the analysis run, composed from operators."""
