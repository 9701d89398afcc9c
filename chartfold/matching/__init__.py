"""Record linkage: find records that refer to the same person but have not been merged."""
