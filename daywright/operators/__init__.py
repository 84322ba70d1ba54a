"""Generic operators that take a DataFrame first, for use with ``DataFrame.transform``."""
