"""Operators for preparing text corpora: language, licences, duplicates, contamination, archives, packing, shards."""
