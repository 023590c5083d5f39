"""Jobs: end-to-end computations over the input tables of a data folder."""
