"""Training-data operators: cleaning, deduplication, scoring, tokenising and packing of text corpora."""
