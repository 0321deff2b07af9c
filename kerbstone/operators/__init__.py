"""Generic DataFrame operators, independent of the crash schema. Column names are passed as arguments."""
