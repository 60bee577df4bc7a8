"""General-purpose DataFrame operators that Spark lacks. None of them reads or writes a dataset."""
