"""The jobs: each takes DataFrames (or a source folder) and returns DataFrames."""
