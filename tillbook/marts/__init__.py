"""The seven business marts. Their functions take cleaned lines and return DataFrames."""
