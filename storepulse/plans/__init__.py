"""Store analytics, implemented as transformations from typed event DataFrames to result DataFrames."""
