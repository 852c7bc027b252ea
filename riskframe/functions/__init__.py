"""Column expressions: text counts, JSON packing and fingerprints, binning, display wording."""
