"""Column expressions for cleaning names, parsing ids and monetary amounts, and scoring name pairs."""
