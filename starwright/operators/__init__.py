"""Generic DataFrame operators, independent of the sales and campaign domains."""
