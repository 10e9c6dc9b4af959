"""Pure Python reference implementations of the queries, written for clarity. They share no code with the library."""
