"""Generic DataFrame operators for dimensional modelling, independent of the distributor's tables."""
