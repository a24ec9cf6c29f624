"""Reading and writing: landed files, stored tables, exports and scratch space."""
