"""Skew-resistant DataFrame operators for data where one engine, run or reading accounts for most of the rows."""
