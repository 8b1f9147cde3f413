"""Table-in, table-out operators.  None of them reads or writes storage."""
