"""File I/O for raw input, the store, published results and scratch space."""
