"""Domain plans: DataFrame -> DataFrame functions, with no I/O."""
