"""Column expressions for date parsing, finite values, load curves, CSV text and Arrow matrices."""
